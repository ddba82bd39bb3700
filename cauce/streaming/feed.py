"""Structured Streaming jobs over the nested transaction feed.

The feed is a folder of line-delimited JSON files read with the declared nested schema. Every job
keeps its progress in a checkpoint folder, so a stopped job restarted with the same folders resumes
where it stopped: the file source replays an unfinished micro-batch with the same files, and every
sink below is idempotent for a replayed batch. No sink removes or replaces files it wrote before.

* :func:`valid_transactions_stream` splits records into an append-only valid table and a
  quarantine with the first failing rule, both exactly-once file sinks.
* :func:`company_daily_totals_stream` adds each batch's totals per company and day into a versioned
  Parquet table by key, so records count however late they arrive.
* :func:`credit_risk_reports_stream` maintains the three credit-risk reports incrementally: each batch's
  new transactions, companies and persons are joined to those seen before, and new report rows appended.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.functions.columns import iso_date_of
from cauce.plans import credit_risk as cr
from cauce.session import create_marker, list_names, read_marker
from cauce.sources.files import write_csv
from cauce.sources.schemas import TXN_FEED

MONEY_RANGE = cr.MONEY_RANGE
VALID_COLUMNS = ["id_empresa", "id_persona", "monto", "fecha", "fecha_dia"]


def read_feed_stream(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder as a stream of records (new files become new micro-batches)."""
    reader = spark.readStream.schema(TXN_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(feed_dir)


def flattened(feed: DataFrame) -> DataFrame:
    """Records flattened to the transaction columns plus the parsed day."""
    return cr.transactions_of(feed).withColumn("fecha_dia", iso_date_of("fecha"))


def failing_rule_of() -> Column:
    """First failing rule, in order id_empresa, id_persona, monto, fecha; NULL for a valid record."""
    lo, hi = MONEY_RANGE
    return (F.when(F.col("id_empresa").isNull(), F.lit("id_empresa"))
            .when(F.col("id_persona").isNull(), F.lit("id_persona"))
            .when(~F.coalesce(F.col("monto").between(lo, hi), F.lit(False)), F.lit("monto"))
            .when(F.col("fecha_dia").isNull(), F.lit("fecha")))


def run_to_end(query, timeout_s: float | None):
    """Wait for the end of the stream; one that takes longer than ``timeout_s`` is stopped with an
    error, as its output is incomplete. A later run goes on from the checkpoint."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    if query.isActive:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_s} seconds")


# --- valid rows and quarantine ----------------------------------------------------------------------

def valid_transactions_stream(spark: SparkSession, feed_dir: str, valid_dir: str, quarantine_dir: str,
                              checkpoint: str, files_per_batch: int | None = 1,
                              timeout_s: float | None = None) -> None:
    """Process every feed file available now, then stop.

    Valid records go to an append-only Parquet table and rejected ones, with their first failing
    rule, to a quarantine table. Each is a file sink with its own progress folder under
    ``checkpoint``: the sink's log commits each micro-batch's files once, so a restart neither loses
    nor repeats records, and nothing already written is ever removed.
    """
    records = flattened(read_feed_stream(spark, feed_dir, files_per_batch)).withColumn("regla", failing_rule_of())
    sinks = [
        (records.where(F.col("regla").isNull()).select(*VALID_COLUMNS), valid_dir, f"{checkpoint}/valid"),
        (records.where(F.col("regla").isNotNull()), quarantine_dir, f"{checkpoint}/quarantine"),
    ]
    queries = [frame.writeStream.format("parquet").outputMode("append").option("path", path)
               .option("checkpointLocation", ck).trigger(availableNow=True).start()
               for frame, path, ck in sinks]
    for query in queries:
        run_to_end(query, timeout_s)


def read_sink(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The rows a file sink has committed (its log lists the files)."""
    return spark.read.parquet(folder).select(*columns)


# --- running daily totals, merged by key ------------------------------------------------------------

def company_daily_totals_stream(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint: str,
                                files_per_batch: int | None = 1, timeout_s: float | None = None) -> None:
    """Running record count and amount per (company, day) over valid records.

    Each micro-batch is aggregated on its own (a partial aggregate, so a hot company costs no
    more) and its totals are added into the output table by key: the changed keys get new totals
    and replace the older ones. The running totals live in that table rather than in
    watermark-bounded state, so a record counts however late it arrives (90 days late, or more)
    and the final table equals the batch aggregate over the whole feed. The table is parted by month,
    so a batch rewrites only the months it has records of. A restart resumes from the checkpoint, and
    a replayed batch changes nothing; a stream with a new checkpoint adds its records to the table.
    """
    records = flattened(read_feed_stream(spark, feed_dir, files_per_batch)).where(failing_rule_of().isNull())
    keys = ["id_empresa", "fecha_dia"]
    stream = stream_name(spark, checkpoint)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("monto").alias("suma"))
        merge_by_key(spark, delta, table_dir, keys, batch_id, combine={"n": F.sum, "suma": F.sum}, stream=stream,
                     part_by=[F.trunc("fecha_dia", "month")])

    query = (records.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query, timeout_s)


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name for the stream whose progress ``checkpoint`` holds: kept over restarts, new with a new folder."""
    marker = f"{checkpoint}/stream-name"
    create_marker(spark, marker, uuid.uuid4().hex)
    return read_marker(spark, marker)


def _newest(spark: SparkSession, table_dir: str) -> tuple[int, dict]:
    """Number and content of the newest commit; number -1 for a new table.

    A commit holds the table's schema, the folder of each part that has rows, the number of parts, and
    the last batch merged from each stream.
    """
    for name in reversed(list_names(spark, f"{table_dir}/_commits")):
        if name.isdigit():
            text = read_marker(spark, f"{table_dir}/_commits/{name}")
            if text:  # a writer lost while committing leaves an empty file, which commits nothing
                return int(name), json.loads(text)
    return -1, {"folders": {}, "batches": {}}


def merge_by_key(spark: SparkSession, changed: DataFrame, table_dir: str, keys: list[str], batch: int,
                 combine: dict | None = None, stream: str = "", part_by: list[Column] | None = None,
                 parts: int = 64) -> None:
    """Merge ``changed`` into the versioned Parquet table at ``table_dir`` by ``keys``.

    Without ``combine`` the changed rows replace the stored rows with the same keys. With
    ``combine`` (column -> aggregate function, such as ``F.sum``) stored and changed rows of a key are
    combined into one, which turns per-batch totals into running totals.

    The table lies in ``parts`` parts by the hash of ``part_by``, expressions of the keys (the keys
    themselves if not given). Only parts with changed keys are read and written anew, so choose
    ``part_by`` so that a batch's keys fall together. A commit lists the folder of every part;
    earlier files stay, so readers of an earlier version are not disturbed.

    ``batch`` counts the batches of ``stream``. One that is already merged (a micro-batch replayed
    after a restart) changes nothing, while another stream's batches are told apart by its name.
    Streams may share a table in turn; a merge that finds its version taken by another writer fails.
    """
    number, head = _newest(spark, table_dir)
    if head["batches"].get(stream, -1) >= batch:
        return
    parts = head.get("parts", parts)
    place = F.pmod(F.xxhash64(*(part_by or keys)), F.lit(parts)).cast("int")
    changed = changed.persist()
    touched = [str(r[0]) for r in changed.select(place).distinct().collect()]  # at most ``parts`` numbers
    folders = dict(head["folders"])
    if touched:
        stored = [folders[p] for p in touched if p in folders]
        previous = spark.read.schema(changed.schema).parquet(*stored) if stored else changed.limit(0)
        if combine:
            merged = previous.unionByName(changed).groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in combine.items()])
        else:
            cond = [previous[k].eqNullSafe(changed[k]) for k in keys]
            merged = previous.join(changed.select(*keys), cond, "left_anti").unionByName(changed)
        target = f"{table_dir}/v{number + 1:020d}-{uuid.uuid4().hex}"
        # The hint brings a part's rows together, and splits a part too large for one task.
        merged.withColumn("__part", place).hint("rebalance", F.col("__part")).write.partitionBy("__part").parquet(target)
        folders |= {p: f"{target}/__part={p}" for p in touched}
    schema = changed.schema.jsonValue()
    changed.unpersist()
    commit = {"schema": schema, "parts": parts, "folders": folders, "batches": head["batches"] | {stream: batch}}
    _commit(spark, table_dir, number, commit)


def _commit(spark: SparkSession, table_dir: str, number: int, content: dict) -> None:
    """Commit ``content`` as the successor of commit ``number``; fails if another writer came first."""
    # Beyond the newest name of all, as an empty file may hold the next number.
    taken = [int(name) for name in list_names(spark, f"{table_dir}/_commits") if name.isdigit() and int(name) > number]
    if any(read_marker(spark, f"{table_dir}/_commits/{n:020d}") for n in taken) or not create_marker(
            spark, f"{table_dir}/_commits/{max([number, *taken]) + 1:020d}", json.dumps(content)):
        raise RuntimeError(f"another writer changed {table_dir} during the merge; run the batch again")


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current contents of a table maintained by :func:`merge_by_key`."""
    number, head = _newest(spark, table_dir)
    if number < 0:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    schema = T.StructType.fromJson(head["schema"])
    if not head["folders"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*head["folders"].values())


# --- incremental credit-risk reports ---------------------------------------------------------------

def credit_risk_reports_stream(spark: SparkSession, feed_dir: str, risk: DataFrame, out_dir: str, checkpoint: str,
                               company: str = cr.REPORT_COMPANY, files_per_batch: int | None = 1,
                               timeout_s: float | None = None) -> None:
    """Maintain the credit-risk reports as the feed streams in.

    Valid transactions above the amount, rows of the report company and persons within a band are kept
    once each, as Parquet under ``out_dir``. A micro-batch adds those not seen before, joins them to all
    others and to the validated, scored risk table, and appends the rows to pipe-delimited CSV files, one
    folder per report. A pair is joined in the batch that brings its later side, so no row comes twice.

    One commit per batch makes its entities and report rows valid together. A restart resumes from the
    checkpoint; a batch cut off before its commit runs again, and its earlier files stay unread.
    """
    feed = read_feed_stream(spark, feed_dir, files_per_batch)
    scored = risk.where(cr.risk_rule()).distinct().withColumn("riesgo_ponderado", cr.weighted_risk_of())
    stream = stream_name(spark, checkpoint)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        number, head = _newest(spark, out_dir)
        if head["batches"].get(stream, -1) >= batch_id:
            return
        lots, lot = list(head["folders"].values()), uuid.uuid4().hex
        # Stored first, so that the text is parsed once.
        batch.write.parquet(f"{out_dir}/_seen/{lot}/records")
        records = spark.read.schema(TXN_FEED).parquet(f"{out_dir}/_seen/{lot}/records")
        old, new = {}, {}
        for name, rows in _report_entities(records, company).items():
            old[name] = _seen(spark, out_dir, lots, name, rows.schema)
            rows.subtract(old[name]).write.parquet(f"{out_dir}/_seen/{lot}/{name}")
            new[name] = _seen(spark, out_dir, [lot], name, rows.schema)
        persons = old["persons"].unionByName(new["persons"])
        companies = old["companies"].unionByName(new["companies"])
        found = new["transactions"].join(companies, "id_empresa").join(persons, "id_persona")
        if lots:
            found = found.unionByName(old["transactions"].join(old["companies"], "id_empresa").join(new["persons"], "id_persona"))
            if not new["companies"].isEmpty():
                found = found.unionByName(old["transactions"].join(new["companies"], "id_empresa").join(persons, "id_persona"))
        found = (found.withColumn("report", cr.segment_of(F.col("edad"), F.col("salario")))
                 .join(scored, F.col("id_persona") == F.col("id_cliente")).select(*cr.REPORT_COLUMNS))
        write_csv(found.withColumn("lot", F.lit(lot)), out_dir, sep="|", partition_by=["report", "lot"], mode="append")
        _commit(spark, out_dir, number, {"folders": head["folders"] | {str(number + 1): lot},
                                         "batches": head["batches"] | {stream: batch_id}})

    query = (feed.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query, timeout_s)


def _report_entities(records: DataFrame, company: str) -> dict[str, DataFrame]:
    """The transactions, companies and persons of ``records`` that can reach a report."""
    return {
        "transactions": cr.transactions_of(records).where(cr.transaction_rule() & (F.col("monto") > F.lit(cr.MIN_AMOUNT))),
        "companies": cr.companies_of(records).where(cr.company_rule() & (F.col("nombre_empresa") == F.lit(company))),
        "persons": cr.persons_of(records).where(
            cr.person_rule() & cr.segment_of(F.col("edad"), F.col("salario")).isNotNull()),
    }


def _seen(spark: SparkSession, out_dir: str, lots: list[str], name: str, schema: T.StructType) -> DataFrame:
    if not lots:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{out_dir}/_seen/{lot}/{name}" for lot in lots])


def read_stream_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by :func:`credit_risk_reports_stream`."""
    lots = list(_newest(spark, out_dir)[1]["folders"].values())
    return cr.read_reports(spark, out_dir, lots)
