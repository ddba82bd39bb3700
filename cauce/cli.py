"""Command line for the jobs: ``spark-submit cauce/cli.py <command> ...`` or ``python -m cauce.cli``.

File-based jobs read their sources and write their outputs where the arguments say; ``table``
runs any job of the form ``job(spark, root)`` over a folder of Parquet tables and writes its result
as Parquet. Existing outputs are an error unless ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

from cauce.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cauce", description=__doc__.splitlines()[0])
    p.add_argument("--master", help="Spark master for local runs (spark-submit sets it on a cluster)")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("credit-risk-reports", help="three credit-risk reports from the JSON feed and the scores")
    c.add_argument("--feed", required=True)
    c.add_argument("--risk", required=True)
    c.add_argument("--out", required=True)

    c = sub.add_parser("normalize-feed", help="transaction, company and person tables from the JSON feed")
    c.add_argument("--feed", required=True)
    c.add_argument("--out", required=True)

    c = sub.add_parser("payroll", help="payroll summary per age from the pipe-delimited roster")
    c.add_argument("--roster", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--restartable", action="store_true", help="save the per-age aggregate midway and reuse it")
    c.add_argument("--checkpoint", help="folder for the saved aggregate (default: under spark.checkpoint.dir)")

    c = sub.add_parser("prepare-campaign", help="clean the semicolon call file for modelling")
    c.add_argument("--calls", required=True)
    c.add_argument("--out", required=True)

    c = sub.add_parser("patient-export", help="deduplicated female patients with a known infector, by province")
    c.add_argument("--patients", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--partitions", type=int, default=2)

    c = sub.add_parser("top-cities", help="real cities with the most confirmed cases")
    c.add_argument("--cases", required=True)
    c.add_argument("--k", type=int, default=3)

    c = sub.add_parser("stream-valid", help="stream the feed into valid rows and a quarantine")
    for arg in ("--feed", "--valid", "--quarantine", "--checkpoint"):
        c.add_argument(arg, required=True)

    c = sub.add_parser("stream-daily-totals", help="stream the feed into running totals per company and day")
    for arg in ("--feed", "--table", "--checkpoint"):
        c.add_argument(arg, required=True)

    c = sub.add_parser("stream-reports", help="maintain the credit-risk reports as the feed streams in")
    for arg in ("--feed", "--risk", "--out", "--checkpoint"):
        c.add_argument(arg, required=True)

    c = sub.add_parser("table", help="run job(spark, root) over a folder of Parquet tables")
    c.add_argument("job", help="module:function, for example cauce.plans.campaign:campaign_outlier_report")
    c.add_argument("--root", required=True)
    c.add_argument("--out", required=True)

    for name, s in sub.choices.items():
        if name not in ("top-cities", "stream-valid", "stream-daily-totals", "stream-reports"):
            s.add_argument("--overwrite", action="store_true", help="replace an existing output")
    return p


def main(argv: list[str] | None = None) -> dict:
    """Run one command; returns a small summary (also printed as JSON)."""
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    mode = "overwrite" if getattr(args, "overwrite", False) else "errorifexists"
    from cauce.plans import campaign, credit_risk, outbreak, staff
    from cauce.sources.files import read_csv_typed
    from cauce.sources.schemas import RISK_SCORES
    from cauce.streaming import feed as streaming

    summary: dict = {"command": args.command}
    if args.command == "credit-risk-reports":
        out = credit_risk.credit_risk_reports_job(spark, args.feed, args.risk, args.out, mode=mode)
        summary["rows"] = out.count()
    elif args.command == "normalize-feed":
        summary["rows"] = credit_risk.normalize_transaction_feed_job(spark, args.feed, args.out, mode).count()
    elif args.command == "payroll":
        if args.restartable:
            out = staff.payroll_by_age_restartable_job(spark, args.roster, args.out, args.checkpoint, mode)
        else:
            out = staff.payroll_by_age_job(spark, args.roster, args.out, mode)
        summary["rows"] = out.count()
    elif args.command == "prepare-campaign":
        summary["rows"] = campaign.prepare_campaign_job(spark, args.calls, args.out, mode).count()
    elif args.command == "patient-export":
        out, known = outbreak.patient_export_job(spark, args.patients, args.out, args.partitions, mode)
        summary.update(rows=out.count(), with_known_infector=known)
    elif args.command == "top-cities":
        summary["rows"] = [r.asDict() for r in outbreak.top_outbreak_cities_job(spark, args.cases, args.k).collect()]
    elif args.command == "stream-valid":
        streaming.valid_transactions_stream(spark, args.feed, args.valid, args.quarantine, args.checkpoint)
    elif args.command == "stream-daily-totals":
        streaming.company_daily_totals_stream(spark, args.feed, args.table, args.checkpoint)
    elif args.command == "stream-reports":
        risk = read_csv_typed(spark, args.risk, RISK_SCORES, sep=";", multiline=False)
        streaming.credit_risk_reports_stream(spark, args.feed, risk, args.out, args.checkpoint)
    elif args.command == "table":
        module, _, func = args.job.partition(":")
        job = getattr(importlib.import_module(module), func)
        job(spark, args.root).write.mode(mode).parquet(args.out)
        summary["out"] = args.out
    print(json.dumps(summary, default=str))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
