"""Probabilistic record linkage for stays without a usable patient id.

Candidates are the patients with a linked stay in the same *block*: same sex and residence, and
birth year within one year. Each candidate is compared with the stay on *match keys*, such as the
facility, a chronic illness or a date bucket. Match keys are aggregated into one row per patient,
which avoids joining a stay to every stay in a long history.

A stay has dozens of candidates, so candidate pairs are never shuffled. Instead, stays and patients
are co-partitioned by ``area``, a partition id derived from sex, residence and birth-year band, and
are joined and compared within each partition.

A conditional logit model scores the candidates. It is trained on linked stays treated as unlinked,
using leave-one-out counts. A patient is proposed when they are more likely than all other
candidates and a new patient combined, which is when a proposal is more often right than wrong.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    array_repeat,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dayofmonth,
    exp,
    explode,
    flatten,
    floor,
    getbit,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    trim,
    unix_date,
    upper,
    when,
    xxhash64,
    year,
)

from wardmetrics.functions import case_groups
from wardmetrics.functions.logic import holds
from wardmetrics.models.choice import fit_conditional_logit
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import lookup_join, get_shuffle_partitions
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_scope,
)

# Stays admitted on this day of the month have their patient ids masked for evaluation.
HELD_OUT_DAY = 15
# Maximum number of linked stays sampled for training.
TRAINING_STAYS = 20_000
# Larger blocks are not selective enough and are skipped. Their stays rely on the narrower blocks.
MAX_BLOCK_PATIENTS = 40

# Columns that each blocking rule adds to sex, residence and birth year.
_BLOCKING_KEYS = ((), ("facility_id",), ("quarter",), ("facility_id", "quarter"))
# Columns compared by exact match.
_EXACT_MATCH_FIELDS = ("facility_id", "born", "birth_rank", "principal_dx", "root")
# Date bucket widths. Stays match if an admission or discharge date of each falls in the same
# bucket, on either of two offset grids.
_DATE_PROXIMITY_DAYS = (1, 16, 64, 256, 1024)
_ILLNESS_MATCH_KEY_TYPE = len(_EXACT_MATCH_FIELDS) + len(_DATE_PROXIMITY_DAYS)
_NUM_MATCH_KEY_TYPES = _ILLNESS_MATCH_KEY_TYPE + 1

# Number of bins per numeric feature. The last bin is open-ended.
_NUM_LEVELS = 12
_BIRTH_STEP_DAYS = 61
_BINNED_FEATURES = ("history", "birth_gap", "town", "rivals")

# Width of the birth-year bands used for partitioning, and the target partition size.
_BAND_YEARS = 8
_STAYS_PER_PARTITION = 100_000
# Patients with more stays than this have repeated match keys capped before they are collected.
_LONG_HISTORY = 256
_BLOCKING_COLUMNS = ("sex", "residence", "born", "facility_id", "quarter")


def extract_linkage_attributes(stays: DataFrame) -> DataFrame:
    """Select linkage attributes, keyed by ``stay``, from stays joined with their linkage records.

    ``birthday`` is the estimated birth date in epoch days: the midpoint of the one-year range
    implied by the age. The input must have ``illnesses``, a nullable array of distinct codes.
    """
    age = col("age").cast("long")
    admit_day = unix_date("admit_date").cast("long")
    return stays.select(
        struct(*STAY_KEY).alias("stay"),
        *["patient_id", "sex", "residence", "facility_id", "birth_rank", "illnesses"],
        upper(trim("principal_dx")).alias("principal_dx"),
        case_groups.root().alias("root"),
        (year("admit_date") - age).alias("born"),
        (admit_day - floor((age + 0.5) * 365.25)).alias("birthday"),
        admit_day.alias("admitted"),
        unix_date("discharge_date").cast("long").alias("discharged"),
        floor(admit_day / 91).alias("quarter"),
    )


def propose_patients(
    stays: DataFrame,
    training_stays: int = TRAINING_STAYS,
    block_patients: int = MAX_BLOCK_PATIENTS,
) -> DataFrame:
    """Return ``proposed_id`` and its probability, ``chance``, for unlinked stays with a match.

    ``stays`` is the materialized output of ``extract_linkage_attributes``, with a null
    ``patient_id`` for unlinked stays. The result does not depend on row order.
    """
    linked = stays.where(isnotnull("patient_id"))
    training_sample = linked.orderBy(xxhash64("stay"), "stay").limit(training_stays)
    query_stays = stays.where(isnull("patient_id")).union(training_sample).distinct()
    query_stays = materialize(
        query_stays.withColumn("number", monotonically_increasing_id())
    )
    num_partitions = max(
        get_shuffle_partitions(stays.sparkSession),
        stays.count() // _STAYS_PER_PARTITION,
    )
    comparisons = materialize_and_clean_up(
        stays.sparkSession,
        lambda: _compare(query_stays, linked, num_partitions, block_patients),
    )
    weights = lit(_learn(comparisons.where(isnotnull("own_id"))))

    def score_candidate(candidate: Column) -> Column:
        score = sum((weights[index] for index in _feature_indices(candidate)), lit(0.0))
        return struct(
            exp(score).alias("odds"), candidate["patient_id"].alias("patient_id")
        )

    # Sort the candidates so their odds are summed in a deterministic order. The arrays are small.
    candidates = sort_array(transform("options", score_candidate), asc=False)
    ranked = comparisons.where(isnull("own_id")).select(
        "stay", candidates.alias("options")
    )
    best_match = col("options")[0]
    total_odds = aggregate("options.odds", lit(1.0), lambda acc, odds: acc + odds)
    probability = (best_match["odds"] / total_odds).alias("chance")
    proposals = ranked.select(
        "stay", best_match["patient_id"].alias("proposed_id"), probability
    )
    return materialize(proposals).where(col("chance") > 0.5)


def unlinked_stay_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_stays: int = TRAINING_STAYS,
    block_patients: int = MAX_BLOCK_PATIENTS,
) -> DataFrame:
    """Propose a patient for each stay with a missing or placeholder id, and evaluate the results.

    Stays admitted on the 15th of a month are ``held_out``: their ids are masked and they are
    treated as unlinked. ``proposed_id`` is null when no candidate is likely enough.

    Overwrites ``proposed_links``, which also includes the match probability as ``chance``, and
    ``link_evaluation``, which counts correct matches, incorrect matches and abstentions among the
    held-out stays. The input is not modified.
    """
    data = HospitalData(spark, data_dir)
    data.verify("stays", "stay_links", "diagnoses", "code_lists")
    output = OutputFolder(spark, output_dir)
    is_held_out = col("usable") & holds(dayofmonth("admit_date") == HELD_OUT_DAY)
    links = data.placeholders.flag_usable(data.stay_links).withColumn(
        "held_out", is_held_out
    )
    masked_links = links.withColumn(
        "patient_id", when(col("usable") & ~is_held_out, col("patient_id"))
    )
    comorbidities = data.code_list("stay_comorbidity").keep_listed(data.diagnoses)
    illnesses = comorbidities.groupBy(*STAY_KEY).agg(
        collect_set(trim("code")).alias("illnesses")
    )

    with scratch_scope():
        joined = data.without_duplicates(data.stays).join(masked_links, STAY_KEY)
        stays = materialize(
            extract_linkage_attributes(joined.join(illnesses, STAY_KEY, "left"))
        )
        proposals = propose_patients(stays, training_stays, block_patients)
        unlinked = joined.where(isnull("patient_id")).select(*STAY_KEY, "held_out")
        proposals = proposals.select("stay.*", "proposed_id", "chance")
        proposed_links = output.replace(
            "proposed_links", unlinked.join(proposals, STAY_KEY, "left")
        )

    ground_truth = links.where(is_held_out).select(*STAY_KEY, "patient_id")
    is_correct = col("proposed_id") == col("patient_id")
    evaluation = proposed_links.join(ground_truth, STAY_KEY).agg(
        count_if(is_correct).alias("right"),
        count_if(~is_correct).alias("wrong"),
        count_if(isnull("proposed_id")).alias("abstained"),
    )
    output.replace("link_evaluation", evaluation)
    return proposed_links.drop("chance")


def _compare(
    query_stays: DataFrame, linked: DataFrame, num_partitions: int, block_patients: int
) -> DataFrame:
    """Return each query ``stay`` with its ``own_id``, if known, and candidates in ``options``."""
    stay_counts = linked.groupBy("patient_id").count()
    frequent_patients = materialize(
        stay_counts.where(col("count") > _LONG_HISTORY).select("patient_id")
    )
    # Replicate a linked stay to every partition that may hold query stays within one birth year.
    partition_ids = array_distinct(
        array(
            _blocking_partition(num_partitions, -1),
            _blocking_partition(num_partitions, 1),
        )
    )
    linked = linked.withColumn("areas", partition_ids)
    short_history_stays = lookup_join(
        linked, frequent_patients, ["patient_id"], "left_anti"
    )
    long_history_stays = lookup_join(
        linked, frequent_patients, ["patient_id"], "left_semi"
    )

    def replicate_to_partitions(df: DataFrame) -> DataFrame:
        replicated = df.withColumn("area", explode("areas")).drop("areas")
        return replicated.repartitionById(num_partitions, "area")

    group_cols = ["patient_id", "areas", *_BLOCKING_COLUMNS]
    blocking_counts = (
        long_history_stays.groupBy(*group_cols)
        .count()
        .union(short_history_stays.select(*group_cols, lit(1)))
    )
    town_counts = materialize(
        linked.groupBy("residence").agg(count("*").alias("town_stays"))
    )
    query_stays = lookup_join(
        query_stays, town_counts, ["residence"], "inner"
    ).withColumn("area", _blocking_partition(num_partitions))
    query_stays = query_stays.withColumnRenamed("patient_id", "own_id").repartitionById(
        num_partitions, "area"
    )

    candidates = _generate_candidates(
        query_stays, replicate_to_partitions(blocking_counts), block_patients
    )
    pairs = (
        query_stays.join(candidates, ["number", "area"])
        .withColumns({"clues": _match_keys(), "candidates": size("patients")})
        .withColumn("patient_id", explode("patients"))
        .join(
            replicate_to_partitions(
                _build_patient_histories(short_history_stays, long_history_stays)
            ),
            ["patient_id", "area"],
        )
        .withColumn("is_own", col("own_id") == col("patient_id"))
    )
    candidate = struct(
        "patient_id", *_binned_features(), _agreement_mask().alias("shared")
    )
    pairs_by_stay = pairs.withColumn("option", candidate).groupBy(
        "number", "area", "stay", "own_id"
    )
    return pairs_by_stay.agg(collect_list("option").alias("options")).drop(
        "number", "area"
    )


def _blocking_partition(num_partitions: int, year_offset: int = 0) -> Column:
    band = floor((col("born") + year_offset) / _BAND_YEARS)
    return pmod(F.hash("sex", "residence", band), lit(num_partitions))


def _generate_candidates(
    query_stays: DataFrame, blocking_counts: DataFrame, block_patients: int
) -> DataFrame:
    """Return each query stay's candidate ``patients`` from blocks within the size limit.

    A linked query stay does not count towards making its own patient a candidate.
    """

    def assign_blocks(stays: DataFrame, *year_offsets: int) -> DataFrame:
        block_keys = [
            xxhash64(lit(rule_id), "sex", "residence", col("born") + offset, *columns)
            for rule_id, columns in enumerate(_BLOCKING_KEYS)
            for offset in year_offsets
        ]
        valid_stays = stays.dropna(subset=["sex", "residence", "born"])
        return valid_stays.withColumn("block", explode(array(*block_keys)))

    join_keys = ["block", "area"]
    probes = assign_blocks(query_stays, -1, 0, 1)
    probed_blocks = probes.select(*join_keys).distinct().hint("shuffle_hash")
    members = assign_blocks(blocking_counts, 0).join(
        probed_blocks, join_keys, "left_semi"
    )
    members = members.groupBy(*join_keys, "patient_id").agg(
        F.sum("count").alias("count")
    )
    # Keeping one member over the limit is enough to detect an oversized block.
    members = get_top_rows(members, join_keys, ["patient_id"], block_patients + 1)
    blocks = members.groupBy(*join_keys).agg(
        collect_list("patient_id").alias("patients"),
        collect_list(when(col("count") == 1, col("patient_id"))).alias("seen_once"),
    )
    own_id = col("own_id")
    other_patients = when(
        array_contains("seen_once", own_id), array_remove("patients", own_id)
    )
    patients = flatten(collect_list(other_patients.otherwise(col("patients"))))
    return (
        probes.join(blocks.where(size("patients") <= block_patients), join_keys)
        .groupBy("number", "area")
        .agg(array_distinct(patients).alias("patients"))
    )


def _match_keys() -> Column:
    """Return a stay's distinct match keys. A missing value yields a null key.

    A key modulo ``_NUM_MATCH_KEY_TYPES`` gives its type.
    """

    def hash_key(key_type: int, value: Column) -> Column:
        key = shiftrightunsigned(xxhash64(value), 8) * _NUM_MATCH_KEY_TYPES + key_type
        return when(value.isNotNull(), key)

    keys = [
        hash_key(key_type, col(name))
        for key_type, name in enumerate(_EXACT_MATCH_FIELDS)
    ]
    keys += [
        (2 * floor((col(date_col) + grid * (days // 2)) / days) + grid)
        * _NUM_MATCH_KEY_TYPES
        + key_type
        for key_type, days in enumerate(
            _DATE_PROXIMITY_DAYS, start=len(_EXACT_MATCH_FIELDS)
        )
        for date_col in ("admitted", "discharged")
        for grid in range(min(days, 2))
    ]
    illness_keys = transform(
        "illnesses", lambda code: hash_key(_ILLNESS_MATCH_KEY_TYPE, code)
    )
    return array_union(array(*keys), coalesce(illness_keys, array()))


def _build_patient_histories(
    short_history_stays: DataFrame, long_history_stays: DataFrame
) -> DataFrame:
    """Aggregate stays into one row per patient, with their match keys in ``history``.

    A key shared by several stays appears at least twice. Long histories keep at most two copies of
    each key, so their size is bounded by the date range and the number of distinct codes.
    """
    totals = [count("birthday").alias("stays"), F.sum("birthday").alias("birthdays")]
    # Compute match keys after the shuffle, as they are larger than the stay row itself.
    short_histories = (
        short_history_stays.repartition("patient_id")
        .withColumn("clues", _match_keys())
        .groupBy("patient_id")
    )
    short_histories = short_histories.agg(
        *totals,
        flatten(collect_list("clues")).alias("history"),
        array_distinct(flatten(collect_list("areas"))).alias("areas"),
    )

    keys = long_history_stays.select("patient_id", explode(_match_keys()).alias("clue"))
    key_counts = keys.groupBy("patient_id", "clue").count()
    capped_keys = array_repeat("clue", least("count", lit(2)).cast("int"))
    patient_keys = key_counts.groupBy("patient_id").agg(
        flatten(collect_list(capped_keys)).alias("history")
    )
    partitions = long_history_stays.select("patient_id", explode("areas").alias("area"))
    partitions = partitions.groupBy("patient_id").agg(
        collect_set("area").alias("areas")
    )
    long_histories = (
        long_history_stays.groupBy("patient_id")
        .agg(*totals)
        .join(patient_keys, "patient_id")
    )
    return short_histories.unionByName(long_histories.join(partitions, "patient_id"))


def _agreement_mask() -> Column:
    """Return a bitmask of the key types on which a stay matches another stay of the candidate."""
    history = col("history")

    def is_repeated(key: Column) -> Column:
        return size(history) - size(array_remove(history, key)) > 1

    def set_type_bit(mask: Column, key: Column) -> Column:
        type_bit = call_function(
            "shiftleft", lit(1), pmod(key, lit(_NUM_MATCH_KEY_TYPES)).cast("int")
        )
        return mask.bitwiseOR(coalesce(type_bit, lit(0)))

    shared_keys = when(col("is_own"), F.filter("clues", is_repeated))
    return aggregate(
        shared_keys.otherwise(array_intersect(history, "clues")), lit(0), set_type_bit
    )


def _binned_features() -> list[Column]:
    """Bin the history length, birth date difference, town size and candidate count."""
    mean_birthday = _leave_one_out_total(
        "birthdays", col("birthday")
    ) / _leave_one_out_total("stays")
    features = [
        log2(_leave_one_out_total("stays")),
        F.abs(col("birthday") - mean_birthday) / _BIRTH_STEP_DAYS,
        log(3.0, "town_stays"),
        log2("candidates"),
    ]
    return [
        least(floor(feature), lit(_NUM_LEVELS - 1)).cast("int").alias(name)
        for name, feature in zip(_BINNED_FEATURES, features, strict=True)
    ]


def _feature_indices(candidate: Column) -> list[Column]:
    """Return a candidate's one-hot indices: one per binned feature and per match key type."""
    levels = [candidate[name] for name in _BINNED_FEATURES]
    levels += [
        getbit(candidate["shared"], lit(key_type)).cast("int")
        for key_type in range(_NUM_MATCH_KEY_TYPES)
    ]
    return [index * _NUM_LEVELS + level for index, level in enumerate(levels)]


def _leave_one_out_total(total: str, own: Column | int = 1) -> Column:
    """Return a patient's total over their linked stays, excluding the query stay's contribution."""
    return col(total) - when(col("is_own"), own).otherwise(0)


def _learn(examples: DataFrame) -> np.ndarray:
    """Fit the feature weights on the driver. Sample size and candidates per stay are bounded."""
    candidate = col("option")
    pairs = examples.withColumn("option", explode("options")).select(
        xxhash64("stay").alias("case"),
        (candidate["patient_id"] == col("own_id")).alias("is_own"),
        array(*_feature_indices(candidate)).alias("features"),
    )
    pairs = pairs.toArrow()
    features = pairs["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(_BINNED_FEATURES) + _NUM_MATCH_KEY_TYPES)
    _, case_ids = np.unique(pairs["case"].to_numpy(), return_inverse=True)
    labels = pairs["is_own"].to_numpy()
    order = np.lexsort((*features.T, labels, case_ids))
    return fit_conditional_logit(
        features[order], case_ids[order], labels[order], _NUM_LEVELS * features.shape[1]
    )
