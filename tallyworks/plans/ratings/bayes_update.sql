WITH
-- include occupation_posteriors
SELECT * FROM posteriors
