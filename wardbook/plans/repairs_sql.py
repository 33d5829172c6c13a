"""DuckDB SQL equivalents of standalone repairs that do not use random sampling."""

SEQUENTIAL_VISIT_IDS = """
SELECT row_seq, visit_id AS old_visit_id,
       (SELECT coalesce(max(visit_id), 0) FROM visits WHERE batch_no = 1)
           + row_number() OVER (ORDER BY row_seq) AS visit_id
FROM visits WHERE batch_no > 1
"""
