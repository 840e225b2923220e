-- Snapshot partitions that survive retention of {days} days as of {as_of}.
WITH b AS ({snapshot_backfill})
SELECT _pt, rows FROM b WHERE _pt + INTERVAL {days} DAY > DATE '{as_of}'
