-- The matched fact rows that name a measure and have a value.
-- uses: matched_facts
SELECT * FROM matched_facts WHERE measure_id IS NOT NULL AND prevalence_pct IS NOT NULL
