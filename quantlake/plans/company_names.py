"""Tickers of one company whose name is spelled differently in their profiles.

Names are compared in a short form without accents, punctuation and legal forms.  With k changes
allowed, at least one of k + 1 parts of the longer form stands unchanged in the other one, at most k
characters away from its place.  Joining on such parts finds every match without pairing all names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quantlake.sources.profiles import parse_company_profiles, profile_fields
from quantlake.sources.store import stored

#: Words that say what kind of company it is, not which.
LEGAL_FORMS = ["inc", "corp", "ltd", "plc", "sa", "ag", "nv", "se", "llc", "gmbh"]
#: One change is allowed for so many characters of the longer name.
CHARACTERS_PER_EDIT = 8


def short_form(name: str) -> str:
    """``name`` in lower case without accents, punctuation, legal forms and further spaces."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M")).lower()
    words = "".join(c if unicodedata.category(c)[0] == "L" or c.isdigit() else " " for c in plain).split()
    return " ".join(w for w in words if w not in LEGAL_FORMS)


@F.pandas_udf(StringType())
def _short_forms(names: pd.Series) -> pd.Series:
    return names.map(short_form)


def company_names(profiles: DataFrame) -> DataFrame:
    """Each symbol's name in its newest usable profile, overviews first; without one, no row."""
    fields = profile_fields(parse_company_profiles(profiles).where(F.size("attributes") > 0))
    newest = Window.partitionBy("symbol").orderBy(
        F.desc("fetched_at"), (F.col("source") == "overview").desc_nulls_last(), F.asc_nulls_last("name"))
    return (fields.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1 AND name IS NOT NULL")
            .select("symbol", "name"))


def similar_forms(forms: DataFrame) -> DataFrame:
    """Pairs (a, b, edits) of different ``form`` values that differ by few enough characters."""
    sized = forms.select("form", F.length("form").alias("n"))
    # Part number i of a form with n characters and k changes starts at i * n div (k + 1).
    parts = "SELECT form AS a, n, i, substring(form, i * n div (k + 1) + 1, (i + 1) * n div (k + 1) - i * n div (k + 1)) AS part"
    longer = sized.sparkSession.sql(
        parts + " FROM (SELECT *, n div {per} AS k FROM {sized} WHERE n >= {per}) LATERAL VIEW explode(sequence(0, k)) AS i",
        sized=sized, per=CHARACTERS_PER_EDIT)
    # For every length n that a longer form may have, all places where one of its parts may stand.
    shorter = sized.sparkSession.sql("""
        SELECT DISTINCT form AS b, n, i, substring(form, start + 1, (i + 1) * n div (k + 1) - i * n div (k + 1)) AS part
        FROM (SELECT form, m, n, n div {per} AS k
              FROM (SELECT form, n AS m FROM {sized}) LATERAL VIEW explode(sequence(m, m + m div ({per} - 1) + 1)) AS n)
        LATERAL VIEW explode(sequence(0, k)) AS i
        LATERAL VIEW explode(sequence(greatest(0, i * n div (k + 1) - k), i * n div (k + 1) + k)) AS start
        WHERE n - m <= k AND k > 0 AND start + (i + 1) * n div (k + 1) - i * n div (k + 1) <= m""",
        sized=sized, per=CHARACTERS_PER_EDIT)
    pairs = longer.join(shorter, ["n", "i", "part"]).where("a != b").select("a", "b").distinct()
    most = F.floor(F.greatest(F.length("a"), F.length("b")) / CHARACTERS_PER_EDIT)
    return pairs.withColumn("edits", F.levenshtein("a", "b")).where(F.col("edits") <= most)


def match_companies(profiles: DataFrame) -> DataFrame:
    """Pairs of symbols whose names are equal but for one change in every eight characters.

    Symbols without a name, or with nothing left of it in short form, match none.
    """
    names = stored(company_names(profiles).withColumn("form", _short_forms("name")).where("form != ''"), "company-names")
    forms = names.select("form").distinct()
    # Forms of equal length meet in both orders, so each pair of forms is brought into one.
    unlike = similar_forms(forms).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "edits").distinct()
    alike = forms.select(F.col("form").alias("a"), F.col("form").alias("b"), F.lit(0).alias("edits"))
    x = names.select(F.col("form").alias("a"), F.struct("symbol", "name").alias("_x"))
    y = names.select(F.col("form").alias("b"), F.struct("symbol", "name").alias("_y"))
    pairs = unlike.union(alike).join(x, "a").join(y, "b").where("a != b OR _x.symbol < _y.symbol")
    first, second = F.least("_x", "_y"), F.greatest("_x", "_y")
    return pairs.select(first["symbol"].alias("symbol_a"), second["symbol"].alias("symbol_b"),
                        first["name"].alias("name_a"), second["name"].alias("name_b"), "edits")
