"""Company overview and profile snapshots: JSON objects to attribute maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.functions.text import json_object, strip_ws

# Keys carrying the same field in the two snapshot layouts, first present wins.
NAME_KEYS = ("Name", "longName")
SECTOR_KEYS = ("Sector", "sector")
COUNTRY_KEYS = ("Country", "country")

ERROR_KEY = "Error Message"


# The next number in a JSON text after all strings and signs before it.
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A character of private use that marks a quoted number.
MARK = ""


def _attributes(text: Column) -> Column:
    """Members of a JSON object as text, numbers as they were written at any depth.

    Parsing rewrites numbers (1.50 to 1.5, large ones to exponents), so the values are taken from a
    copy of the text in which numbers are quoted and marked, and lose quotes and marks afterwards.
    """
    marked = json_object(F.regexp_replace(text, NEXT_NUMBER, f'$1"{MARK}$2"'))
    written = F.transform_values(marked, lambda key, value: F.regexp_replace(value, f'"?{MARK}([0-9.eE+-]++)"?', "$1"))
    return F.when(json_object(text).isNotNull(), written)


def _with_status(profiles: DataFrame) -> DataFrame:
    attrs = _attributes(F.col("profile"))
    parsed = profiles.withColumn("attributes", attrs)
    m = F.col("attributes")
    status = (F.when(m.isNull(), F.lit("invalid_json"))
              .when((F.col("source") == "overview") & (F.size(m) == 0), F.lit("empty"))
              .when((F.col("source") == "overview") & F.map_contains_key(m, ERROR_KEY),
                    F.lit("error_message"))
              .otherwise(F.lit("ok")))
    return parsed.withColumn("status", status)


def parse_company_profiles(profiles: DataFrame) -> DataFrame:
    """One attribute map per accepted snapshot (repeats kept).

    Values are the JSON values as text: strings as they are, JSON null as
    NULL, numbers, booleans, arrays and objects as JSON text.  Only overviews
    are checked (empty or error objects are rejected); profiles are not.
    """
    return (_with_status(profiles).where(F.col("status") == "ok")
            .select("symbol", "source", "fetched_at", "attributes"))


def rejected_profiles(profiles: DataFrame) -> DataFrame:
    """Snapshots refused by ``parse_company_profiles``, with the reason."""
    return (_with_status(profiles).where(F.col("status") != "ok")
            .select("symbol", "source", "fetched_at", F.col("status").alias("reason")))


def _first_present(m: Column, keys: tuple[str, ...]) -> Column:
    out = F.lit(None).cast("string")
    for key in reversed(keys):
        out = F.when(F.map_contains_key(m, key), m[key]).otherwise(out)
    return out


def _clean_text(c: Column) -> Column:
    t = strip_ws(c)
    return F.when((t != "") & (t != "None"), t)


def profile_fields(parsed: DataFrame) -> DataFrame:
    """Typed name, sector and country from parsed attribute maps."""
    m = F.col("attributes")
    return parsed.select(
        "symbol", "source", "fetched_at",
        _clean_text(_first_present(m, NAME_KEYS)).alias("name"),
        _clean_text(_first_present(m, SECTOR_KEYS)).alias("sector"),
        _clean_text(_first_present(m, COUNTRY_KEYS)).alias("country"))


# Reference SQL (DuckDB dialect, tables as views): each accepted snapshot's
# top-level members as a text map.
PARSE_COMPANY_PROFILES_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS rid, symbol, source, fetched_at, profile,
         CASE WHEN json_valid(profile) AND json_type(profile) = 'OBJECT'
              THEN json_keys(profile) END AS ks
  FROM company_profiles),
ok AS (
  SELECT * FROM r WHERE ks IS NOT NULL
    AND NOT (source = 'overview' AND (len(ks) = 0 OR list_contains(ks, 'Error Message')))),
kv AS (
  SELECT ok.rid, e.key AS k,
         CASE WHEN json_type(e.value) = 'VARCHAR' THEN json_extract_string(e.value, '$')
              WHEN json_type(e.value) = 'NULL' THEN NULL
              ELSE CAST(e.value AS VARCHAR) END AS v
  FROM ok, json_each(ok.profile) AS e),
m AS (SELECT rid, map_from_entries(list(struct_pack(k := k, v := v))) AS attributes
      FROM kv GROUP BY rid)
SELECT ok.symbol, ok.source, ok.fetched_at, coalesce(m.attributes, MAP {}) AS attributes
FROM ok LEFT JOIN m ON m.rid = ok.rid
"""

REJECTED_PROFILES_SQL = """
WITH r AS (
  SELECT symbol, source, fetched_at,
         CASE WHEN json_valid(profile) AND json_type(profile) = 'OBJECT'
              THEN json_keys(profile) END AS ks
  FROM company_profiles)
SELECT symbol, source, fetched_at,
  CASE WHEN ks IS NULL THEN 'invalid_json'
       WHEN len(ks) = 0 THEN 'empty'
       ELSE 'error_message' END AS reason
FROM r
WHERE ks IS NULL OR (source = 'overview' AND (len(ks) = 0 OR list_contains(ks, 'Error Message')))
"""
