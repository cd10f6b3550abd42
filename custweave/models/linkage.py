"""Probabilistic record linkage for profiles that share no email address, phone number or username.

Profiles are grouped by several match rules, each requiring agreement on a set of fields and optionally allowing a typo
in one name. Match probabilities are estimated without labels, following Fellegi and Sunter (1969): value frequencies
give the probability that unrelated profiles agree by chance, and the agreement in excess of chance gives each rule's
true duplicate rate. A rare name therefore produces a link, while a common name or placeholder does not.

There are no pairwise comparisons. Each group member is linked to the group's minimum `profile_id`, and the links are
resolved into connected components.
"""

from dataclasses import dataclass
from functools import reduce
from math import prod
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expm1,
    floor,
    get,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from custweave.functions.keys import null_if_empty
from custweave.functions.times import SECONDS_PER_DAY
from custweave.operators.aggregates import count_rows, union_by_name
from custweave.operators.columns import filter_not_null
from custweave.operators.components import connected_components
from custweave.operators.joins import join_lookup
from custweave.sinks.scratch import materialize
from custweave.sources.tables import read_profiles

# Birth timestamps of larger magnitude are treated as milliseconds; as seconds they would be centuries from 1970.
_MAX_BIRTH_SECONDS = 10**10


@dataclass(frozen=True)
class MatchRule:
    """The conditions that profiles must meet to form a match group.

    The `equal` fields must match exactly, and `similar` must match after deleting at most one character from each side.
    `uncontradicted` may be null but must not conflict: people with the same name and address are often parent and
    child, and twins share a birth date.
    """

    equal: tuple[str, ...]
    similar: str | None = None
    uncontradicted: str = "birth_day"

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.equal, self.similar) if self.similar else self.equal

    @property
    def name(self) -> str:
        return ", ".join(
            f"similar {field}" if field == self.similar else field
            for field in self.fields
        )


MATCH_RULES = (
    MatchRule(("first", "birth_day"), similar="last"),
    MatchRule(("last", "birth_day"), similar="first"),
    MatchRule(("first", "street"), similar="last"),
    MatchRule(("last", "street"), similar="first"),
    MatchRule(("first", "birth_day", "street")),
    MatchRule(("first", "birth_day"), uncontradicted="last"),
    MatchRule(("last", "birth_day"), uncontradicted="first"),
)


def _normalize_match_fields() -> dict[str, Column]:
    dob = col("dob")
    birth_seconds = when(
        dob.between(-_MAX_BIRTH_SECONDS, _MAX_BIRTH_SECONDS), dob
    ).otherwise(dob / 1000)
    text_fields = {
        name: regexp_replace(lower(name), r"[^\p{L}\p{N}]+", "")
        for name in ("first", "last", "street")
    }
    return {name: null_if_empty(text) for name, text in text_fields.items()} | {
        "birth_day": floor(birth_seconds / SECONDS_PER_DAY)
    }


def _hash_field(field: str) -> Column:
    return when(col(field).isNotNull(), xxhash64(lit(field), field))


def _with_value_frequencies(profiles: DataFrame) -> DataFrame:
    """Add `others_<field>` for each field: the number of other profiles with the same value, or null if none."""
    fields = profiles.drop("profile_id").columns
    hashes = array(*map(_hash_field, fields))
    field_values = filter_not_null(
        profiles.select("profile_id", posexplode(hashes).alias("field", "value")),
        "value",
    )
    shared_values = (
        field_values.groupBy("value")
        .agg((count_rows() - 1).alias("others"))
        .filter(col("others") > 0)
    )
    frequency_cols = [
        F.max(when(col("field") == index, col("others"))).alias(f"others_{name}")
        for index, name in enumerate(fields)
    ]
    frequencies = (
        join_lookup(field_values, shared_values, ["value"], "inner")
        .groupBy("profile_id")
        .agg(*frequency_cols)
    )
    return profiles.join(frequencies, "profile_id", "left")


def _build_match_candidates(profiles: DataFrame, n_profiles: int) -> DataFrame:
    """Return one row per profile and rule whose fields are non-null, with the `chance` of a coincidental match."""

    def build_candidate(rule: MatchRule) -> Column:
        frequencies = [
            coalesce(f"others_{field}", lit(1)) / n_profiles for field in rule.fields
        ]
        has_fields = reduce(and_, (col(field).isNotNull() for field in rule.fields))
        return struct(
            lit(MATCH_RULES.index(rule)).alias("rule"),
            when(has_fields, xxhash64(lit(rule.name), *rule.equal)).alias("block"),
            (col(rule.similar) if rule.similar else lit("")).alias("similar"),
            _hash_field(rule.uncontradicted).alias("witness"),
            (-expm1(-n_profiles * prod(frequencies))).alias("chance"),
        )

    return filter_not_null(
        profiles.select(
            "profile_id", inline(array(*map(build_candidate, MATCH_RULES)))
        ),
        "block",
    )


def _expand_deletion_variants(candidates: DataFrame) -> DataFrame:
    """Explode each candidate into `group` keys for its full `similar` value and every single-character deletion.

    A string's hash is the XOR of its (position, character) hashes. Characters after a deletion shift left by one, so
    all variants can be derived from two running XORs in time linear in the string length.
    """
    candidate_key = ["profile_id", "rule"]
    is_first_char = col("place") == 0
    characters = posexplode(split("similar", "")).alias("place", "character")
    exploded = (
        candidates.dropDuplicates(candidate_key).select("*", characters).drop("similar")
    )
    char_hash, shifted_hash = (
        xxhash64(col("place") - shift, "character") for shift in (0, 1)
    )
    full_window = Window.partitionBy(*candidate_key)
    running_window = full_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    hashes = array_compact(
        array(
            prefix_hash.bitwiseXOR(suffix_hash),
            when(is_first_char, bit_xor(char_hash).over(full_window)),
        )
    )
    variants = exploded.withColumn("variant", hashes).withColumn(
        "variant", explode("variant")
    )
    return variants.select(
        "profile_id",
        "rule",
        "witness",
        "chance",
        xxhash64("block", "variant").alias("group"),
    )


def _find_match_groups(candidates: DataFrame) -> DataFrame:
    """Return `profile_id`, `rule`, `anchor` (the group's minimum id) and `chance` for groups of two or more profiles.

    Fuzzy matching is applied only to profiles that share their blocking key with another profile.
    """
    shared_blocks = candidates.groupBy("block").count().filter(col("count") > 1)
    variants = materialize(
        _expand_deletion_variants(
            join_lookup(candidates, shared_blocks, ["block"], "left_semi")
        )
    )
    groups = (
        variants.groupBy("group")
        .agg(
            F.min("profile_id").alias("anchor"),
            F.max("chance").alias("chance"),
            (F.min("profile_id") < F.max("profile_id")).alias("several"),
            F.min("witness").eqNullSafe(F.max("witness")).alias("uncontradicted"),
        )
        .filter(col("several") & col("uncontradicted"))
    )
    members = join_lookup(
        variants.select("profile_id", "rule", "group"), groups, ["group"], "inner"
    )
    return members.groupBy("profile_id", "rule", "anchor").agg(
        F.min("chance").alias("chance")
    )


def _estimate_duplicate_rates(candidates: DataFrame, matches: DataFrame) -> list[float]:
    """Estimate, per rule, the fraction of profiles that match another profile beyond what chance explains."""
    matched_profiles = matches.select("rule", "profile_id").distinct()
    excess_rate = try_divide(
        count("profile_id") - F.sum("chance"), count("chance") - F.sum("chance")
    )
    by_rule = (
        union_by_name(candidates.select("rule", "chance"), matched_profiles)
        .groupBy("rule")
        .agg(greatest(excess_rate, lit(0.0)))
    )
    rates = dict(by_rule.collect())
    return [rates.get(rule_index, 0.0) for rule_index in range(len(MATCH_RULES))]


def link_profiles(profiles: DataFrame, min_probability: float = 0.8) -> DataFrame:
    """Return one row per profile with its `person_id` (the person's minimum `profile_id`) and their `n_profiles`.

    `match_probability` and `matched_on` describe the profile's strongest link, and are null if it has none.
    """
    fields = [value.alias(name) for name, value in _normalize_match_fields().items()]
    normalized = materialize(profiles.select("profile_id", *fields))
    candidates = materialize(
        _build_match_candidates(
            _with_value_frequencies(normalized), max(normalized.count(), 1)
        )
    )
    matches = materialize(_find_match_groups(candidates))
    duplicate_rate = get(lit(_estimate_duplicate_rates(candidates, matches)), "rule")
    probability = try_divide(
        duplicate_rate, duplicate_rate + (1 - duplicate_rate) * col("chance")
    )
    links = matches.withColumn("probability", probability).filter(
        col("probability") >= min_probability
    )

    components = connected_components(links.select("profile_id", "anchor").distinct())
    strongest_links = links.groupBy("profile_id").agg(
        F.max(struct("probability", "rule")).alias("link")
    )
    return (
        profiles.select("profile_id")
        .join(components.withColumnRenamed("node", "profile_id"), "profile_id", "left")
        .join(strongest_links, "profile_id", "left")
        .select(
            "profile_id",
            coalesce("component", "profile_id").alias("person_id"),
            coalesce("size", lit(1)).alias("n_profiles"),
            col("link.probability").alias("match_probability"),
            get(lit([rule.name for rule in MATCH_RULES]), "link.rule").alias(
                "matched_on"
            ),
        )
    )


def query_profile_record_linkage(spark: SparkSession, tables: str) -> DataFrame:
    """Link stored profiles that belong to the same person, using only names, birth dates and addresses."""
    return link_profiles(read_profiles(spark, tables))
