"""DuckDB reference SQL for the results of the queries in `streams` after all input has been processed."""

from cardiosift.queries.scoring_sql import SCORE_RECORDS, WARNING_RULES
from cardiosift.queries.shared_sql import (
    COMPLETE_EXAMS,
    RECORD_COLUMNS,
    REQUESTS,
    expand_template,
)

STREAM_SCORE_RECORDS = SCORE_RECORDS

STREAM_DEDUP_ROWS = (
    f"SELECT DISTINCT {expand_template('#', RECORD_COLUMNS)} FROM {COMPLETE_EXAMS}"
)

STREAM_MONTHLY_KPIS = """
    SELECT date_trunc('month', exam_date)::DATE AS exam_month, count(*) AS n, count(*) FILTER (target = 1) AS positives,
           count(*) FILTER (target = 0) AS negatives, 100 * positives / nullif(positives + negatives, 0) AS positive_pct
    FROM exams GROUP BY exam_month"""

STREAM_DAILY_WARNINGS = f"""
    SELECT submitted_at::DATE AS form_day, count(*) AS forms,
           count(*) FILTER ({" OR ".join(f"{name} {rule}" for name, rule in WARNING_RULES.items())}) AS warned,
           {", ".join(f"count(*) FILTER ({name} {rule}) AS warn_{name}" for name, rule in WARNING_RULES.items())}
    FROM {REQUESTS} GROUP BY form_day"""
