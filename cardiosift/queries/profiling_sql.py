"""DuckDB reference SQL for the queries in `profiling`."""

from cardiosift.queries.shared_sql import (
    CATEGORICAL_FEATURES,
    ENCODED_EXAMS,
    FEATURES,
    CLAMP_BOUNDS,
    RECORD_COLUMNS,
    expand_template,
    pearson_sql,
    union_all_sql,
)


def _unpivot_sql(columns, labelled: bool = False) -> str:
    """Build SQL that unpivots `columns` to one row per exam and column, dropping null values."""
    union_sql = union_all_sql(
        f"SELECT row_id, '#' AS feature, status, #::DOUBLE AS value FROM {ENCODED_EXAMS}",
        columns,
    )
    return f"(SELECT * FROM ({union_sql}) WHERE value IS NOT NULL {'AND status IS NOT NULL' if labelled else ''})"


def _histogram_sql(values_sql: str, num_bins: int, keys: str) -> str:
    return f"""
        WITH spanned AS (SELECT *, min(value) OVER w AS low, max(value) OVER w AS high
                         FROM {values_sql} WINDOW w AS (PARTITION BY feature)),
             counted AS (SELECT {keys}, count(*) AS n,
                                if(high = low, 0,
                                   least(floor({num_bins} * (value - low) / (high - low)), {num_bins - 1}))::INT AS bin
                         FROM spanned GROUP BY ALL),
             grid AS (SELECT *, unnest(range(if(high = low, 1, {num_bins})))::INT AS bin
                      FROM (SELECT DISTINCT {keys}, low, high FROM spanned))
        SELECT {keys}, bin, round(low + bin * (high - low) / {num_bins}, 6) + 0e0 AS bin_low,
               round(low + (bin + 1) * (high - low) / {num_bins}, 6) + 0e0 AS bin_high, coalesce(n, 0) AS n
        FROM grid LEFT JOIN counted USING ({keys}, bin)"""


_KPIS = """count(*) AS n, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
           n - positives - negatives AS unlabelled,
           100 * positives / nullif(positives + negatives, 0) AS positive_pct"""

DATASET_KPIS = f"SELECT {_KPIS}, 13 AS features FROM exams"

SITE_KPIS = f"SELECT site_id, {_KPIS} FROM exams GROUP BY site_id"

CLASS_DISTRIBUTION = """
    SELECT target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
    FROM exams WHERE target IS NOT NULL GROUP BY target"""

FEATURE_CATALOG = f"""
    SELECT feature, feature_no, description, trim(split_part(description, '(', 1), ' ') AS short_label,
           n_missing, n_distinct
    FROM feature_dictionary
    JOIN ({union_all_sql(f"SELECT '#', count(*) - count(#), count(DISTINCT #) FROM {ENCODED_EXAMS}", FEATURES)})
         AS filling(feature, n_missing, n_distinct) USING (feature)"""

_NUMERIC = [name for name in RECORD_COLUMNS if name != "sex"]
_STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")
_SUMMARY = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
              quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
              max(value) AS max_value"""

DESCRIBE_NUMERIC = f"""
    SELECT feature, n, {expand_template("round_even(#, 3) + 0e0 AS #", _STATISTICS)}
    FROM (SELECT feature, {_SUMMARY}
          FROM (VALUES {expand_template("('#')", _NUMERIC)}) AS wanted(feature) LEFT JOIN {_unpivot_sql(_NUMERIC)} USING (feature)
          GROUP BY feature)"""

PREVIEW_ROWS = f"""
    SELECT * REPLACE (CASE WHEN isfinite(oldpeak) THEN oldpeak END AS oldpeak)
    FROM (SELECT row_id, {expand_template("#", RECORD_COLUMNS)} FROM exams ORDER BY row_id LIMIT 10)"""

_LABEL = """
    CASE WHEN # >= 0
         THEN (SELECT code_labels FROM feature_dictionary WHERE feature = '#')[#::BIGINT + 1] END AS #_label"""

DECODE_LABELS = f"SELECT row_id, {expand_template(_LABEL, (*CATEGORICAL_FEATURES, 'target'))} FROM {ENCODED_EXAMS}"

HISTOGRAM = _histogram_sql(_unpivot_sql(CLAMP_BOUNDS), 22, "feature")

HISTOGRAM_BY_CLASS = _histogram_sql(
    _unpivot_sql(("age", "thalach"), labelled=True), 20, "feature, status"
)

CATEGORY_COUNTS = f"SELECT feature, value::INT AS code, count(*) AS n FROM {_unpivot_sql(CATEGORICAL_FEATURES)} GROUP BY ALL"

CROSSTAB_BY_CLASS = f"""
    SELECT feature, value::INT AS code, status, count(*) AS n
    FROM {_unpivot_sql(("sex", "cp"), labelled=True)} GROUP BY ALL"""

SCATTER_POINTS = f"""
    SELECT age, thalach, status, count(*) AS n FROM {ENCODED_EXAMS}
    WHERE age IS NOT NULL AND thalach IS NOT NULL AND status IS NOT NULL GROUP BY ALL"""

_CLASS_VALUES = _unpivot_sql(CLAMP_BOUNDS, labelled=True)
_CLASS_SUMMARY = (
    f"(SELECT feature, status, {_SUMMARY} FROM {_CLASS_VALUES} GROUP BY ALL)"
)
_FENCED = f"""(
    SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                   WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM {_CLASS_VALUES} JOIN {_CLASS_SUMMARY} USING (feature, status))"""

BOX_STATS = f"""
    SELECT feature, status, n, q1, median, q3, min(value) FILTER (side IS NULL) AS whisker_low,
           max(value) FILTER (side IS NULL) AS whisker_high, count(side) AS outliers
    FROM {_FENCED} GROUP BY ALL"""

BOX_OUTLIERS = (
    f"SELECT row_id, feature, status, value, side FROM {_FENCED} WHERE side IS NOT NULL"
)

DENSITY_BY_CLASS = f"""
    WITH widths AS (SELECT *, greatest(1.059 * least(std, (q3 - q1) / 1.349) * n ** (-0.2),
                                       (max_value - min_value) / 100) AS h,
                           unnest(range(100))::INT AS grid_no
                    FROM {_CLASS_SUMMARY} WHERE min_value < max_value),
         grid AS (SELECT *, min_value - 2 * h + grid_no * (max_value - min_value + 4 * h) / 99 AS x FROM widths),
         heights AS (SELECT feature, status, grid_no, h AS bandwidth, x,
                            avg(exp(-(((x - value) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS density
                     FROM grid JOIN {_CLASS_VALUES} USING (feature, status) GROUP BY ALL)
    SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM heights"""

CORRELATION_MATRIX = f"""
    WITH cells AS (SELECT feature_x, unnest([{expand_template("'#'", RECORD_COLUMNS)}]) AS feature_y
                   FROM (VALUES {expand_template("('#')", RECORD_COLUMNS)}) AS names(feature_x)),
         pairs AS (SELECT x.feature AS feature_x, y.feature AS feature_y, count(*) AS n,
                          {pearson_sql("x.value", "y.value")} AS r
                   FROM {_unpivot_sql(RECORD_COLUMNS)} AS x JOIN {_unpivot_sql(RECORD_COLUMNS)} AS y USING (row_id) GROUP BY ALL)
    SELECT feature_x, feature_y, coalesce(n, 0) AS n, r FROM cells LEFT JOIN pairs USING (feature_x, feature_y)"""

_WITH_TARGET = f"""
    SELECT '#' AS feature, {pearson_sql('#', 'target')} AS r FROM {ENCODED_EXAMS}
    WHERE # IS NOT NULL AND target IS NOT NULL"""

TARGET_CORRELATION = f"""
    SELECT *, row_number() OVER (ORDER BY r NULLS LAST, feature)::INT AS rank_no, coalesce(r > 0, false) AS is_positive
    FROM ({union_all_sql(_WITH_TARGET, FEATURES)})"""

_HEADLINE = ("rows", "features", "positives", "negatives", "positive_pct")

OVERVIEW_REPORT = f"""
    WITH kpi AS (SELECT *, n AS "rows" FROM ({DATASET_KPIS})),
         class AS (SELECT *, n AS "count" FROM ({CLASS_DISTRIBUTION})),
         described AS ({DESCRIBE_NUMERIC})
    SELECT * FROM (
        {union_all_sql("SELECT 'kpi', 'all', '#', kpi.#::DOUBLE FROM kpi", _HEADLINE)}
        UNION ALL {union_all_sql("SELECT 'class', target::VARCHAR, '#', class.# FROM class", ("count", "share"))}
        UNION ALL {union_all_sql("SELECT 'describe', feature, '#', # FROM described", ("n", *_STATISTICS))}
    ) AS figures(section, item, statistic, value)"""

_BOX_ITEMS = ("q1", "median", "q3", "whisker_low", "whisker_high", "outliers")

EXPLORATION_REPORT = f"""
    WITH box AS ({BOX_STATS})
    SELECT * FROM (
        SELECT 'histogram', feature, 'all', bin::VARCHAR, n::DOUBLE FROM ({HISTOGRAM})
        UNION ALL SELECT 'histogram_by_class', feature, status, bin::VARCHAR, n FROM ({HISTOGRAM_BY_CLASS})
        UNION ALL SELECT 'category_counts', feature, 'all', code::VARCHAR, n FROM ({CATEGORY_COUNTS})
        UNION ALL SELECT 'crosstab_by_class', feature, status, code::VARCHAR, n FROM ({CROSSTAB_BY_CLASS})
        UNION ALL SELECT 'correlation_matrix', feature_x, 'all', feature_y, r FROM ({CORRELATION_MATRIX})
        UNION ALL SELECT 'density_by_class', feature, status, grid_no::VARCHAR, density FROM ({DENSITY_BY_CLASS})
        UNION ALL {union_all_sql("SELECT 'box_stats', feature, status, '#', # FROM box", _BOX_ITEMS)}
    ) AS figures(chart, feature, status, item, value)"""

# First bin edge, last bin edge and bin width for each measurement.
_BANDS = """(VALUES ('age', 25e0, 80e0, 5e0), ('trestbps', 90, 210, 10), ('chol', 120, 580, 20),
                    ('thalach', 70, 210, 10), ('oldpeak', 0, 6.5, 0.5)) AS grids(feature, low, high, step)"""

OUTCOME_BY_BAND = f"""
    WITH bands AS (
        SELECT feature, band, CASE WHEN band > 0 THEN low + (band - 1) * step END AS band_low,
               CASE WHEN low + band * step <= high THEN low + band * step END AS band_high
        FROM (SELECT *, unnest(range(((high - low) / step)::INT + 2)) AS band FROM {_BANDS})
    )
    SELECT bands.*, count(value) AS n, count(*) FILTER (status = 'disease') AS positives,
           count(*) FILTER (status = 'healthy') AS negatives,
           100 * positives / nullif(positives + negatives, 0) AS positive_pct
    FROM bands LEFT JOIN {_unpivot_sql(CLAMP_BOUNDS)} AS measured ON measured.feature = bands.feature
         AND value >= coalesce(band_low, '-inf'::DOUBLE) AND value < coalesce(band_high, 'inf'::DOUBLE)
    GROUP BY bands.feature, band, band_low, band_high"""
