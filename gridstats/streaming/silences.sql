WITH heard AS (
  SELECT DISTINCT zone_id, arrived_at FROM live_readings
), gaps AS (
  SELECT zone_id, arrived_at AS silent_from, lead(arrived_at) OVER (PARTITION BY zone_id ORDER BY arrived_at) AS silent_until FROM heard
), silent AS (
  SELECT * FROM gaps WHERE coalesce(silent_until, (SELECT max(arrived_at) FROM live_readings)) - silent_from > INTERVAL 12 HOUR
), sent AS (
  SELECT s.zone_id, s.silent_from, s.silent_until, m.ts, m.carbon_direct, m.cfe_pct,
         row_number() OVER (PARTITION BY s.zone_id, s.silent_from ORDER BY m.ts DESC, m.arrived_at DESC, m.message_id DESC) AS place
  FROM silent s JOIN live_readings m ON m.zone_id = s.zone_id AND m.arrived_at <= s.silent_from
)
SELECT zone_id, silent_from, silent_until, ts AS last_ts, carbon_direct, cfe_pct FROM sent WHERE place = 1
