"""DuckDB reference SQL for the queries in `preparation`."""

from cardiosift.queries.shared_sql import (
    CLEAN_RECORDS,
    COMPLETE_EXAMS,
    FEATURES,
    FORM_INPUTS,
    CLAMP_BOUNDS,
    RECORD_COLUMNS,
    REQUESTS,
    SPLIT_RECORDS,
    TRAIN_RECORDS,
    expand_template,
    pearson_sql,
    union_all_sql,
    assign_split_sql,
)

ENCODE_CATEGORY = "SELECT row_id, sex, CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS sex_code FROM exams"

DROP_INCOMPLETE = (
    f"SELECT row_id, {expand_template('#', RECORD_COLUMNS)} FROM {COMPLETE_EXAMS}"
)

DEDUP_ROWS = f"SELECT * FROM {CLEAN_RECORDS}"

ASSEMBLE_FEATURES = f"SELECT row_id, [{expand_template('#::DOUBLE', FEATURES)}] AS features, target AS label FROM {CLEAN_RECORDS}"

_TARGET_CORRELATION_TEMPLATE = f"SELECT '#' AS feature, count(*) AS n, {pearson_sql('#', 'target')} AS r FROM clean"

CLEAN_TARGET_CORRELATION = f"""
    WITH clean AS {CLEAN_RECORDS}
    SELECT *, row_number() OVER (ORDER BY r NULLS LAST, feature)::INT AS rank_no, coalesce(r > 0, false) AS is_positive
    FROM ({union_all_sql(_TARGET_CORRELATION_TEMPLATE, FEATURES)})"""

STRATIFIED_SPLIT = f"SELECT row_id, target, split FROM {SPLIT_RECORDS}"

BALANCED_CLASS_WEIGHTS = f"""
    SELECT target, count(*) AS n, sum(count(*)) OVER () / (2 * count(*)) AS weight
    FROM {TRAIN_RECORDS} GROUP BY target"""

_SCALE = "if(count(DISTINCT #) = 1, 1, stddev_pop(#))"

FIT_SCALER = f"""
    WITH train AS {TRAIN_RECORDS}
    {union_all_sql(f"SELECT '#' AS feature, count(*) AS n, avg(#) AS mean, {_SCALE} AS scale FROM train", FEATURES)}"""

PREPARE_TRAINING_DATA = f"""
    WITH records AS {SPLIT_RECORDS}, train AS (SELECT * FROM records WHERE split = 'train')
    SELECT row_id, split, target,
           {expand_template(f"(# - (SELECT avg(#) FROM train)) / (SELECT {_SCALE} FROM train) AS #", FEATURES)}
    FROM records"""

STANDARDIZE = f"""
    SELECT row_id, split, [{expand_template('#', FEATURES)}] AS features, target AS label FROM ({PREPARE_TRAINING_DATA})"""

MERGE_CLEAN_EXAMS = f"""
    SELECT min(row_id) AS row_id, {expand_template("#", RECORD_COLUMNS)}, count(*) AS copies,
           min(loaded_at)::DATE AS first_day, max(loaded_at)::DATE AS last_day
    FROM {COMPLETE_EXAMS} GROUP BY ALL"""

CLEANING_FUNNEL = f"""
    SELECT exams.site_id, count(*) AS raw_rows, count(*) - count(complete.row_id) AS incomplete_rows,
           count(complete.row_id) - count(clean.row_id) AS repeated_rows, count(clean.row_id) AS kept_rows,
           100 * repeated_rows / raw_rows AS repeated_pct
    FROM exams LEFT JOIN {COMPLETE_EXAMS} AS complete ON complete.row_id = exams.row_id
               LEFT JOIN {CLEAN_RECORDS} AS clean ON clean.row_id = exams.row_id
    GROUP BY exams.site_id"""


def _leakage_audit_sql(variant: str, records_sql: str) -> str:
    return f"""
        WITH assigned AS ({assign_split_sql(records_sql)}),
             seen AS (SELECT DISTINCT {expand_template("#", RECORD_COLUMNS)}, true AS in_train FROM assigned WHERE split = 'train')
        SELECT '{variant}' AS variant, split, count(row_id) AS n, count(in_train) AS leaked,
               100 * leaked / nullif(n, 0) AS leaked_pct
        FROM (VALUES ('val'), ('test')) AS holdouts(split)
        LEFT JOIN assigned USING (split) LEFT JOIN seen USING ({expand_template("#", RECORD_COLUMNS)})
        GROUP BY split"""


DUPLICATE_LEAKAGE_AUDIT = f"""
    ({_leakage_audit_sql("with_repeats", COMPLETE_EXAMS)}) UNION ALL ({_leakage_audit_sql("deduplicated", CLEAN_RECORDS)})"""


def _range_check_sql(feature: str, low: float, high: float) -> str:
    return f"""
        SELECT '{feature}' AS feature, {low}::DOUBLE AS clamp_low, {high}::DOUBLE AS clamp_high,
               (SELECT min({feature}) FROM train)::DOUBLE AS train_min,
               (SELECT max({feature}) FROM train)::DOUBLE AS train_max,
               count({feature}) AS n_forms,
               count(*) FILTER ({feature} < {low}::DOUBLE) AS below_clamp,
               count(*) FILTER ({feature} > {high}::DOUBLE) AS above_clamp,
               count(*) FILTER ({feature} < (SELECT min({feature}) FROM train)) AS below_train,
               count(*) FILTER ({feature} > (SELECT max({feature}) FROM train)) AS above_train
        FROM requests"""


TRAINING_RANGE_CHECK = f"""
    WITH train AS {TRAIN_RECORDS}, requests AS {REQUESTS}
    {" UNION ALL ".join(_range_check_sql(name, *bounds) for name, bounds in CLAMP_BOUNDS.items())}"""

LABEL_CONFLICTS = f"""
    SELECT least(sick.row_id, well.row_id) AS row_id, {expand_template("#", FEATURES)},
           sick.copies AS positives, well.copies AS negatives
    FROM {CLEAN_RECORDS} AS sick JOIN {CLEAN_RECORDS} AS well USING ({expand_template("#", FEATURES)})
    WHERE sick.target = 1 AND well.target = 0"""

FEATURE_DRIFT = f"""
    WITH train AS {TRAIN_RECORDS}, inputs AS {FORM_INPUTS},
         pooled AS ({union_all_sql("SELECT '#' AS feature, #::DOUBLE AS old, NULL::DOUBLE AS new FROM train", FEATURES)}
                    UNION ALL {union_all_sql("SELECT '#', NULL, # FROM inputs WHERE # IS NOT NULL", FEATURES)}),
         gaps AS (SELECT *, count(old) OVER up / nullif(count(old) OVER whole, 0)
                            - count(new) OVER up / nullif(count(new) OVER whole, 0) AS gap
                  FROM pooled
                  WINDOW whole AS (PARTITION BY feature), up AS (PARTITION BY feature ORDER BY coalesce(old, new)))
    SELECT feature, count(old) AS n_train, count(new) AS n_forms, avg(old) AS train_mean, avg(new) AS form_mean,
           max(abs(gap)) AS distance
    FROM gaps GROUP BY feature"""
