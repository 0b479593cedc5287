-- Roster centre codes with nulls tagged ALC-UNKNOWN.
SELECT ingest_seq, coalesce(alc_code, 'ALC-UNKNOWN') AS alc_code, alc_code IS NULL AS tagged FROM fellows_cohort
