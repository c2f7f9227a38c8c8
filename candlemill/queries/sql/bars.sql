-- Last versions that have a close.
SELECT * FROM $last_versions WHERE close IS NOT NULL
