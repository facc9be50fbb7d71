-- The downloads from before the newest releases.
SELECT * FROM downloads WHERE fetched_at < '2026-02-01'
