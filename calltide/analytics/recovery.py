"""Recover quarantined messages by applying unambiguous repairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltide.analytics.quality import resolve_call_time
from calltide.operators.json_values import parse_records
from calltide.operators.payloads import lacks_required_field, payload_text
from calltide.schemas import CALL_SCHEMA, CALL_FIELDS, CALL_TIME, MESSAGE_ID


def repair_messages(quarantine: DataFrame) -> DataFrame:
    """Return the repaired call for each quarantined message, with an ``is_recovered`` flag.

    Single-element arrays are unwrapped, invalid dates become null, and an invalid or missing
    timestamp is reconstructed from the date and time of day. A call is recovered if it then has a
    call number, a crime type and a timestamp.
    """
    text = F.btrim(payload_text(), F.lit(" \t\r\n"))
    is_array = text.startswith("[") & text.endswith("]")
    unwrapped = F.when(
        is_array, F.substr(text, F.lit(2), F.length(text) - 2)
    ).otherwise(text)
    payloads = quarantine.select(*MESSAGE_ID, "verdict", unwrapped.alias("text"))
    time_cols = {
        "time_rebuilt": F.col(CALL_TIME).isNull() & resolve_call_time().isNotNull(),
        CALL_TIME: resolve_call_time(),
    }
    return (
        parse_records(
            payloads, F.col("text"), CALL_SCHEMA, keep=[*MESSAGE_ID, "verdict"]
        )
        .withColumns(time_cols)
        .withColumn("is_recovered", ~lacks_required_field())
        .select(*MESSAGE_ID, "verdict", "is_recovered", "time_rebuilt", *CALL_FIELDS)
    )


def recovered_calls(repaired: DataFrame) -> DataFrame:
    """Return the repaired calls that are valid for republishing."""
    return repaired.filter("is_recovered").select(*CALL_FIELDS)
