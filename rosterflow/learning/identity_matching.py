"""Identify ids that belong to the same person but are not linked in the crosswalk.

Implements the Fellegi-Sunter (1969) record linkage model. Known id changes estimate how often each field agrees
for a true match (m-probability). Value frequencies estimate how often it agrees by chance (u-probability). Known changes
also estimate how rarely one person's two ids appear in the same file, which distinguishes an id change from twins.
"""

import math
from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.audits.raw_tables import IDENTIFIER_SHAPES
from rosterflow.operators.crosswalk import filter_complete_pairs
from rosterflow.operators.hot_keys import skew_join_by_count
from rosterflow.operators.pairs import candidate_pairs
from rosterflow.operators.relational import first_per_key, aggregate_by_keys, union_all
from rosterflow.sources.scratch import checkpoint

_IDENTITY_COLUMNS = [
    "bene_mbi_id",
    "bene_1st_name",
    "bene_last_name",
    "bene_sex_cd",
    "bene_brth_dt",
    "state_county_cd",
]
ROSTER_COLUMNS = [
    *_IDENTITY_COLUMNS,
    "file_name",
    "aco_id",
    "performance_year",
    "file_period",
    "alr_file_type",
]

# Sort key that orders reports chronologically.
_REPORTED_AT = """
    try_cast(performance_year AS int) * 10
    + CASE alr_file_type WHEN 'quarterly' THEN try_cast(right(file_period, 1) AS int)
                         WHEN 'settlement' THEN 5 ELSE 0 END"""


def _normalize_name(column: str) -> str:
    return rf"nullif(regexp_replace(upper({column}), r'\P{{L}}+', ''), '')"


MATCH_FIELDS = {
    "first_name": _normalize_name("bene_1st_name"),
    "last_name": _normalize_name("bene_last_name"),
    "birth_date": "string(bene_brth_dt)",
    "county": "nullif(trim(state_county_cd), '')",
    "sex": "IF(trim(bene_sex_cd) IN ('1', '2'), trim(bene_sex_cd), NULL)",
}

# Ids are compared if they agree on all blocking fields, or on all but one.
_BLOCKING_FIELDS = ("first_name", "last_name", "birth_date", "county")
_BLOCKING_KEYS = (
    _BLOCKING_FIELDS,
    *combinations(_BLOCKING_FIELDS, len(_BLOCKING_FIELDS) - 1),
)

# Cap on the count of roster files that list both ids of a pair.
_MAX_SHARED_FILES = 3
# Non-matching pairs are sampled within buckets of at most about this many ids, regardless of cluster size.
_IDS_PER_GROUP = 100_000
_SHARED_FILES = (
    f"least(size(array_intersect(old.files, new.files)), {_MAX_SHARED_FILES})"
)


def build_identity_records(roster_df: DataFrame) -> DataFrame:
    """Return one row per id with its most complete, most frequent field values, first and last report, and files."""
    observations_df = roster_df.filter("bene_mbi_id IS NOT NULL").selectExpr(
        "*", f"{_REPORTED_AT} AS seen"
    )
    variants_df = aggregate_by_keys(
        observations_df,
        _IDENTITY_COLUMNS,
        total="count(*)",
        first_seen="min(seen)",
        last_seen="max(seen)",
        aco_id="max(aco_id)",
        files="collect_set(xxhash64(file_name))",
    )
    field_exprs = ", ".join(f"{sql} AS {field}" for field, sql in MATCH_FIELDS.items())
    normalized_df = variants_df.selectExpr("*", f"struct({field_exprs}) AS traits")
    non_null_count = " + ".join(
        f"int(traits.{field} IS NOT NULL)" for field in MATCH_FIELDS
    )
    return aggregate_by_keys(
        normalized_df,
        ["bene_mbi_id"],
        traits=f"max(struct({non_null_count}, total, traits)).traits",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        aco_id="max(aco_id)",
        files="array_distinct(flatten(collect_list(files)))",
    )


def _unpivot_match_fields(ids_df: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{field}', traits.{field}" for field in MATCH_FIELDS)
    return ids_df.selectExpr(
        "bene_mbi_id", f"stack({len(MATCH_FIELDS)}, {stack_args}) AS (trait, value)"
    ).filter("value IS NOT NULL")


def count_field_values(ids_df: DataFrame) -> DataFrame:
    """Count the ids with each value of each match field, as ``holders``."""
    return aggregate_by_keys(
        _unpivot_match_fields(ids_df), ["trait", "value"], holders="count(*)"
    )


def _field_agreement(field: str) -> str:
    """Return SQL for whether a pair agrees on a field; null if either is missing or two names differ by one typo."""
    old = f"old.traits.{field}"
    new = f"new.traits.{field}"
    is_typo = (
        f"least(length({old}), length({new})) > 3 AND levenshtein({old}, {new}, 1) = 1"
    )
    return (
        f"IF({is_typo}, NULL, {old} = {new})"
        if field.endswith("name")
        else f"({old} = {new})"
    )


def _estimate_file_overlap(ids_df: DataFrame, known_matches_df: DataFrame) -> DataFrame:
    """Estimate the probability of sharing 0, 1, 2 or more files, for matches and for non-matches within an ACO."""
    id_hash = "xxhash64(bene_mbi_id)"
    num_buckets = ids_df.count() // _IDS_PER_GROUP + 1
    window = f"OVER (PARTITION BY aco_id, pmod({id_hash}, {num_buckets}) ORDER BY {id_hash}, bene_mbi_id)"
    random_pairs_df = ids_df.selectExpr(
        "struct(person_id, files) AS old",
        f"lead(struct(person_id, files)) {window} AS new",
    )
    pairs_df = union_all(
        df.selectExpr(f"{_SHARED_FILES} AS shared", f"{is_match} AS same")
        for is_match, df in {
            True: known_matches_df,
            False: random_pairs_df.filter("old.person_id != new.person_id"),
        }.items()
    )
    level_exprs = ", ".join(
        f"""struct('shared_files_{n}' AS trait,
            (count_if(same AND shared = {n}) + {9 / 10**n}D) / (count_if(same) + 10) AS one_person,
            (count_if(NOT same AND shared = {n}) + 1) / (count_if(NOT same) + {_MAX_SHARED_FILES + 1}) AS strangers)"""
        for n in range(_MAX_SHARED_FILES + 1)
    )
    return aggregate_by_keys(pairs_df, [], levels=f"array({level_exprs})").selectExpr(
        "inline(levels)"
    )


def fit_match_model(ids_df: DataFrame, value_counts_df: DataFrame) -> DataFrame:
    """Estimate each field's m-probability (``one_person``) and u-probability (``strangers``) from ids with a ``person_id``.

    Field rows also include the counts of ids and known id changes. Additional rows give both probabilities for each
    number of shared files. The m-probability is smoothed towards a prior of 0.9, so the model is usable before any
    id change is known.
    """
    known_matches_df = (
        ids_df.filter("retired")
        .selectExpr("person_id", "struct(*) AS old")
        .join(
            ids_df.filter("NOT retired").selectExpr("person_id", "struct(*) AS new"),
            "person_id",
        )
    )
    stack_args = ", ".join(
        f"'{field}', {_field_agreement(field)}" for field in MATCH_FIELDS
    )
    field_stats_df = aggregate_by_keys(
        union_all(
            [
                known_matches_df.selectExpr(
                    f"stack({len(MATCH_FIELDS)}, {stack_args}) AS (trait, agrees)"
                ),
                value_counts_df,
            ]
        ),
        ["trait"],
        ids="sum(holders)",
        known_changes="count(agrees)",
        one_person="(count_if(agrees) + 9) / (count(agrees) + 10)",
        strangers="(sum(double(holders) * (holders - 1)) + 1) / (double(sum(holders)) * (sum(holders) - 1) + 2)",
    )
    return union_all(
        [
            field_stats_df.filter("ids > 0"),
            _estimate_file_overlap(ids_df, known_matches_df),
        ]
    )


class MatchWeights:
    """Log2 match weights from a model's nine rows. Agreement weights depend on value frequency and are stored per id."""

    def __init__(self, model: DataFrame):
        rows = {row.trait: row for row in model.collect()}
        self._traits = {field: rows[field] for field in MATCH_FIELDS if field in rows}
        self.differing = dict.fromkeys(MATCH_FIELDS, 0.0) | {
            field: math.log2((1 - row.one_person) / (1 - row.strangers))
            for field, row in self._traits.items()
        }
        # Sharing more files must never increase the weight, even when there are too few known changes to show this.
        overlap_rows = (rows[f"shared_files_{n}"] for n in range(_MAX_SHARED_FILES + 1))
        self.overlap = list(
            accumulate(
                (math.log2(row.one_person / row.strangers) for row in overlap_rows), min
            )
        )
        num_ids = max((row.ids for row in self._traits.values()), default=1)
        known_changes = max(
            (row.known_changes for row in self._traits.values()), default=0
        )
        self.prior = math.log2((known_changes + 1) / (num_ids**2 / 2))

    def of_agreeing(self, ids_df: DataFrame, value_counts_df: DataFrame) -> DataFrame:
        """Add ``agreeing``, a map from each field to the frequency-adjusted weight of agreeing on this id's value."""
        scales = ", ".join(
            f"'{field}', {row.one_person * row.ids}D"
            for field, row in self._traits.items()
        )
        weight_expr = (
            f"log2(CAST(map({scales}) AS map<string, double>)[trait] / holders)"
        )
        frequencies_df = skew_join_by_count(
            _unpivot_match_fields(ids_df),
            value_counts_df,
            ["trait", "value"],
            "holders",
        )
        weights_by_field = (
            f"map_from_entries(collect_list(struct(trait, {weight_expr})))"
        )
        return ids_df.join(
            aggregate_by_keys(
                frequencies_df, ["bene_mbi_id"], agreeing=weights_by_field
            ),
            "bene_mbi_id",
        )


def generate_candidate_pairs(
    ids_df: DataFrame, weights: MatchWeights, threshold: float
) -> DataFrame:
    """Return all pairs in blocks that could reach the threshold, with the more recent, well-formed id as ``new``.

    Block size is not capped. A block whose values are too common for any pair to reach the threshold is subdivided
    by sex, and skipped if that is still not enough. This prunes large blocks, since they come from common values.
    """
    min_weight = (
        math.log2(threshold / (1 - threshold)) - weights.prior - weights.overlap[0]
    )

    def build_block_key(fields: tuple[str, ...]) -> str:
        max_weights = (
            (
                f"agreeing['{name}']"
                if name in fields
                else f"{max(weights.differing[name], 0)}D"
            )
            for name in MATCH_FIELDS
        )
        key = ", ".join(f"'{field}', traits.{field}" for field in fields)
        return f"IF({' + '.join(max_weights)} >= {min_weight}D, xxhash64({key}), NULL)"

    block_keys = ", ".join(
        f"coalesce({build_block_key(fields)}, {build_block_key((*fields, 'sex'))})"
        for fields in _BLOCKING_KEYS
    )
    blocks_df = checkpoint(
        ids_df.selectExpr(
            "bene_mbi_id", f"explode(array({block_keys})) AS block"
        ).filter("block IS NOT NULL")
    )
    block_sizes_df = checkpoint(
        aggregate_by_keys(blocks_df, ["block"], size="count(*)").filter("size > 1")
    )
    pairs_df = candidate_pairs(
        skew_join_by_count(blocks_df, block_sizes_df, ["block"], "size"),
        ["block"],
        "bene_mbi_id",
        "size",
    )

    is_valid_id = rf"bene_mbi_id RLIKE r'^{IDENTIFIER_SHAPES['bene_mbi_id']}\z'"
    record_struct = f"struct(struct({is_valid_id} AS sound, last_seen, first_seen, bene_mbi_id) AS recency, *)"
    pairs_df = pairs_df.select("a", "b").distinct()
    for side in "ab":
        pairs_df = pairs_df.join(
            ids_df.selectExpr(
                f"bene_mbi_id AS {side}", f"{record_struct} AS of_{side}"
            ),
            side,
        )
    a_is_older = "of_a.recency < of_b.recency"
    ordered_df = pairs_df.selectExpr(
        f"IF({a_is_older}, of_a, of_b) AS old", f"IF({a_is_older}, of_b, of_a) AS new"
    )
    return ordered_df.filter("old.person_id != new.person_id AND NOT old.retired")


def propose_matches(
    pairs_df: DataFrame,
    weights: MatchWeights,
    raw_crosswalk_df: DataFrame,
    threshold: float,
) -> DataFrame:
    """Map each id to the current id of its most likely unreported successor, if the probability reaches ``threshold``."""
    weight_terms = [
        f"CASE {_field_agreement(field)} WHEN true THEN new.agreeing['{field}'] WHEN false THEN {mismatch_weight}D ELSE 0 END"
        for field, mismatch_weight in weights.differing.items()
    ]
    weight_terms.append(
        f"array({', '.join(f'{weight}D' for weight in weights.overlap)})[{_SHARED_FILES}]"
    )
    agreeing_fields = ", ".join(
        f"IF({_field_agreement(field)}, '{field}', NULL)"
        for field in sorted(MATCH_FIELDS)
    )
    scored_df = pairs_df.selectExpr(
        "old.bene_mbi_id AS prvs_num",
        "new.person_id AS crnt_num",
        "IF(upper(trim(old.bene_mbi_id)) = upper(trim(new.bene_mbi_id)), 'misspelt_id', 'changed_id') AS kind",
        f"concat_ws(',', {agreeing_fields}) AS agreeing_traits",
        f"round({' + '.join(weight_terms)}, 6) AS match_weight",
        f"1 / (1 + power(2, -(match_weight + {weights.prior}D))) AS probability",
        "new.recency",
    )
    both_directions = (
        "stack(2, prvs_num, crnt_num, crnt_num, prvs_num) AS (prvs_num, crnt_num)"
    )
    reported_df = filter_complete_pairs(raw_crosswalk_df).selectExpr(both_directions)
    unreported_df = scored_df.filter(F.col("probability") >= threshold).join(
        reported_df, ["prvs_num", "crnt_num"], "left_anti"
    )
    return first_per_key(
        unreported_df, ["prvs_num"], "kind DESC, match_weight DESC, recency DESC"
    ).drop("recency")
