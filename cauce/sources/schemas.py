"""Declared schemas of the source files, as the jobs read them.

Every field is nullable: the sources are dirty and validation is a later, explicit step.
"""

from pyspark.sql import types as T

# Nested bank transaction feed (line-delimited JSON): company, person and transaction structs.
TXN_FEED = T.StructType([
    T.StructField("empresa", T.StructType([
        T.StructField("id_empresa", T.StringType()),
        T.StructField("nombre_empresa", T.StringType()),
    ])),
    T.StructField("persona", T.StructType([
        T.StructField("id_persona", T.StringType()),
        T.StructField("nombre_persona", T.StringType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("salario", T.DoubleType()),
    ])),
    T.StructField("transaccion", T.StructType([
        T.StructField("monto", T.DoubleType()),
        T.StructField("fecha", T.StringType()),
    ])),
])

# Credit-risk scores (semicolon CSV).
RISK_SCORES = T.StructType([
    T.StructField("id_cliente", T.StringType()),
    T.StructField("riesgo_central_1", T.DoubleType()),
    T.StructField("riesgo_central_2", T.DoubleType()),
    T.StructField("riesgo_central_3", T.DoubleType()),
])

# Staff roster (pipe CSV): one row per person and employer.
STAFF_ROSTER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("nombre", T.StringType()),
    T.StructField("telefono", T.StringType()),
    T.StructField("correo", T.StringType()),
    T.StructField("fecha_ingreso", T.StringType()),
    T.StructField("edad", T.IntegerType()),
    T.StructField("salario", T.DoubleType()),
    T.StructField("id_empresa", T.StringType()),
])

# Flat transactions (delimited text).
TXN_FLAT = T.StructType([
    T.StructField("id_persona", T.StringType()),
    T.StructField("id_empresa", T.StringType()),
    T.StructField("monto", T.DoubleType()),
    T.StructField("fecha", T.StringType()),
])

# Bank marketing calls, as typed after reading.
CAMPAIGN_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("marital", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("default", T.StringType()),
    T.StructField("balance", T.LongType()),
    T.StructField("housing", T.StringType()),
    T.StructField("loan", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("campaign", T.IntegerType()),
    T.StructField("pdays", T.IntegerType()),
    T.StructField("previous", T.IntegerType()),
    T.StructField("poutcome", T.StringType()),
    T.StructField("y", T.StringType()),
])

# Patients of the outbreak data, as typed after reading.
PATIENT_INFO = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("infection_case", T.StringType()),
    T.StructField("infected_by", T.LongType()),
    T.StructField("contact_number", T.IntegerType()),
    T.StructField("symptom_onset_date", T.StringType()),
    T.StructField("confirmed_date", T.StringType()),
    T.StructField("released_date", T.StringType()),
    T.StructField("deceased_date", T.StringType()),
    T.StructField("state", T.StringType()),
])

# Reported infection clusters (semicolon CSV).
OUTBREAK_CASES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("group", T.StringType()),
    T.StructField("infection_case", T.StringType()),
    T.StructField("confirmed", T.IntegerType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
])


def cast_to(df, schema: T.StructType):
    """Select ``schema``'s columns from ``df`` cast to its types (for inferred reads)."""
    from pyspark.sql import functions as F

    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
