"""Attribute ad sets to the creators whose aliases appear in their names."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.lookup import join_lookup

MATCHES_SCHEMA = "array<struct<priority:bigint,alias:string,creator:string>>"

# Up to this many aliases are inlined in the query as a literal and scanned linearly for every row.
MAX_INLINE_ALIASES = 256


class Roster:
    """Alias lookup for attributing ad sets to creators by name.

    ``aliases`` has the columns ``priority`` (unique, lowest first), ``alias`` and ``creator``; a null
    creator defaults to the alias. Matching is an upper-cased substring search, so an alias also matches
    inside a longer word. Accents and whitespace are significant.

    A small roster is matched without a shuffle. A larger one uses a distributed join.
    """

    def __init__(self, aliases: DataFrame, inline_limit: int = MAX_INLINE_ALIASES):
        self.entries = aliases.select("priority", "alias", "creator")
        self._aliases = aliases.selectExpr(
            "priority", "upper(alias) AS alias", "nvl(creator, alias) AS creator"
        )
        head = self._aliases.take(inline_limit + 1)
        self._inline = (
            [row.asDict() for row in sorted(head)]
            if len(head) <= inline_limit
            else None
        )

    def creators(self) -> DataFrame:
        """Return the distinct ``creator`` values."""
        return self._aliases.select("creator").distinct()

    def match(self, df: DataFrame) -> DataFrame:
        """Add ``matches``: every roster entry found in ``adset_name``, in priority order."""
        matched_df = (
            self._match_by_join(df) if self._inline is None else self._match_inline(df)
        )
        return matched_df.withColumn("matches", F.expr("nvl(matches, array())"))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``creator_1`` and ``creator_2``: the first two distinct matching creators in priority order."""
        matched_df = self.match(df).withColumn(
            "matches", F.expr("array_distinct(matches.creator)")
        )
        tags = {
            "creator_1": F.expr("get(matches, 0)"),
            "creator_2": F.expr("get(matches, 1)"),
        }
        return matched_df.withColumns(tags).drop("matches")

    def _match_inline(self, df: DataFrame) -> DataFrame:
        entries = F.from_json(F.lit(json.dumps(self._inline)), MATCHES_SCHEMA)
        normalized_df = df.withColumn("upper_name", F.upper("adset_name"))
        matches = F.filter(
            entries, lambda entry: F.contains("upper_name", entry["alias"])
        )
        return normalized_df.withColumn(
            "matches", F.when(F.expr("upper_name != ''"), matches)
        ).drop("upper_name")

    def _match_by_join(self, df: DataFrame) -> DataFrame:
        """Explode each distinct name into character n-grams of every alias length and join them to the aliases."""
        alias_lengths = self._aliases.agg(F.collect_set(F.length("alias"))).scalar()
        names = df.where("adset_name != ''").select("adset_name").distinct()
        ngrams = (
            names.select(
                "adset_name",
                F.upper("adset_name").alias("upper_name"),
                alias_lengths.alias("lengths"),
            )
            .selectExpr("adset_name", "upper_name", "explode(lengths) AS width")
            .where("width <= length(upper_name)")
            .selectExpr(
                "adset_name",
                """explode(array_distinct(transform(
                    sequence(1, length(upper_name) - width + 1), at -> substring(upper_name, at, width)
                ))) AS alias""",
            )
        )
        matches = (
            ngrams.join(self._aliases, "alias")
            .groupBy("adset_name")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(priority, alias, creator))) AS matches"
                )
            )
        )
        return join_lookup(df, matches, "adset_name").select(*df.columns, "matches")
