"""Declared schemas of the exported tables.

Every table is read with its schema declared, so a file with a drifted
column type fails at the scan instead of silently changing a result.
"""

from pyspark.sql import types as T

S = T.StringType()
ARR = T.ArrayType(T.StringType())

OBSERVATIONS = T.StructType([
    T.StructField("observation_id", S),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("source", S),
    T.StructField("patient_id", S),
    T.StructField("identifier", S),
    T.StructField("names", ARR),
    T.StructField("telecoms", ARR),
    T.StructField("district", S),
    T.StructField("city", S),
    T.StructField("active", S),
    T.StructField("visit_date", S),
    T.StructField("components", ARR),
    T.StructField("code_system", S),
    T.StructField("code", S),
    T.StructField("value_x", S),
])

CONDITIONS = T.StructType([
    T.StructField("condition_id", S),
    T.StructField("patient_id", S),
    T.StructField("identifier", S),
    T.StructField("telecoms", ARR),
    T.StructField("codings", ARR),
    T.StructField("last_updated", T.TimestampType()),
])

LEDGER_COLUMNS = ["id", "identifier", "name", "mobile_no", "template", "status", "timestamp"]

LEDGER = T.StructType(
    [T.StructField(c, S) for c in LEDGER_COLUMNS[:-1]]
    + [T.StructField("timestamp", T.TimestampNTZType())]
)

BROADCAST = T.StructType([
    T.StructField("id", S),
    T.StructField("send_at", S),
    T.StructField("message_template", T.StructType([
        T.StructField("id", S), T.StructField("name", S)])),
    T.StructField("contact_extra", T.MapType(S, S)),
    T.StructField("contact_phone_number", S),
    T.StructField("status", S),
])

GATEWAY_LOG = T.StructType([
    T.StructField("fetch_id", S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("data", T.ArrayType(BROADCAST)),
])

SEND_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", S),
    T.StructField("run_date", T.DateType()),
    T.StructField("template", S),
    T.StructField("patient_id", S),
    T.StructField("identifier", S),
    T.StructField("attempt_no", T.IntegerType()),
    T.StructField("mobile", S),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_text", S),
    T.StructField("attempted_at", T.TimestampType()),
])

REPORT_COLUMNS = [
    "reported_at", "server_name", "patient_id", "identifier", "mobile", "name",
    "district", "city", "last_mens_date", "last_visit_date", "next_visit_date",
    "gestational_age", "trimester", "status", "date", "month", "outcome", "mode",
]

OUTREACH_REPORT = T.StructType([T.StructField(c, S) for c in REPORT_COLUMNS])

MESSAGE_TEMPLATES = T.StructType([
    T.StructField("template_id", S),
    T.StructField("name", S),
    T.StructField("language", S),
    T.StructField("body_params", ARR),
    T.StructField("status", S),
    T.StructField("created_at", T.TimestampType()),
])

BY_NAME = {
    "observations": OBSERVATIONS,
    "conditions": CONDITIONS,
    "sent_status": LEDGER,
    "gateway_log": GATEWAY_LOG,
    "send_attempts": SEND_ATTEMPTS,
    "outreach_report": OUTREACH_REPORT,
    "message_templates": MESSAGE_TEMPLATES,
}
