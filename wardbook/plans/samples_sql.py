"""DuckDB SQL for the patient file preview."""

PATIENT_PREVIEW = """
SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY row_seq)::INTEGER AS position,
       * EXCLUDE (batch_no)
FROM patients QUALIFY position <= 5
"""
