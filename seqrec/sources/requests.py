"""Recommendation requests as JSON lines: validation with quarantine reasons, and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TOP_K = 10


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_requests(requests: DataFrame, default_top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Parse each trimmed body as JSON and validate it.

    Valid: a JSON object; ``user_id`` a JSON integer or a string of digits; ``top_k`` a
    positive JSON integer or absent (then ``default_top_k``); ``sequence`` absent or a
    list of JSON integers.  Returns (request_id, received_at, user_id, top_k, sequence,
    reason) where ``reason`` is NULL for valid requests.
    """
    v = F.try_parse_json(F.trim(F.col("body")))
    parsed = requests.select("request_id", "received_at", "body", v.alias("_v"))
    # The parser stops after the first value; as the only element of a list, the body must be that value alone.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT") & alone, F.lit(False))
    uid_type = _type_of(F.col("_v"), "$.user_id")
    uid_text = F.try_variant_get("_v", "$.user_id", "string")
    uid_ok = (uid_type == "BIGINT") | ((uid_type == "STRING") & uid_text.rlike(r"^[0-9]+$") & uid_text.try_cast("bigint").isNotNull())
    user_id = F.when(uid_ok, uid_text.try_cast("bigint"))
    k_type = _type_of(F.col("_v"), "$.top_k")
    k_val = F.try_variant_get("_v", "$.top_k", "bigint")
    k_ok = k_type.isNull() | ((k_type == "BIGINT") & (k_val > 0))
    top_k = F.when(k_type.isNull(), F.lit(default_top_k).cast("bigint")).otherwise(k_val)
    s_type = _type_of(F.col("_v"), "$.sequence")
    s_ok = s_type.isNull() | s_type.isin("ARRAY<BIGINT>", "ARRAY<VOID>")
    seq = F.when(s_type.isNull(), F.lit(None).cast("array<bigint>")).otherwise(F.try_variant_get("_v", "$.sequence", "array<bigint>"))
    s_ok = s_ok & ~F.coalesce(F.exists(seq, lambda x: x.isNull()), F.lit(False))
    reason = (
        F.when(~is_object, F.lit("not_a_json_object"))
        .when(~F.coalesce(uid_ok, F.lit(False)), F.lit("bad_user_id"))
        .when(~F.coalesce(k_ok, F.lit(False)), F.lit("bad_top_k"))
        .when(~F.coalesce(s_ok, F.lit(False)), F.lit("bad_sequence"))
    )
    return parsed.select(
        "request_id", "received_at", "body", user_id.alias("user_id"), top_k.alias("top_k"), seq.alias("sequence"), reason.alias("reason")
    )


def export_requests(requests: DataFrame, path: str, files: int = 1) -> None:
    """Write (user_id, sequence, top_k) as JSON lines in ``files`` files."""
    requests.select("user_id", "sequence", "top_k").repartition(files).write.mode("errorifexists").json(path)


REQUEST_FILE_SCHEMA = "user_id bigint, sequence array<bigint>, top_k int"
