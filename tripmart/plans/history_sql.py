"""Reference SQL (DuckDB dialect) for the jobs over the history of landings.

Each constant is a complete query over the landed tables registered as views, and over
``zone_editions`` for the zone labels.
"""

from tripmart.plans.reference_sql import CLEAN_TRIPS_CTE

_KEY = "vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id"
_SHARED = """vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, ratecode_id,
         store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"""
_BEST_OF_LANDING = f"QUALIFY delivery_rank = min(delivery_rank) OVER (PARTITION BY {_KEY}, ingestion_ts)"


def _same(a: str, b: str, columns: str = _KEY) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in columns.split(", "))


VERSIONS_CTE = CLEAN_TRIPS_CTE + f""", best AS (
  SELECT {_SHARED}, airport_fee, cbd_congestion_fee, CAST(0 AS DOUBLE) AS ehail_fee, 0 AS trip_type,
         ingestion_ts, trip_duration_seconds, 'yellow' AS taxi_type, year, month
  FROM yellow_ranked {_BEST_OF_LANDING}
  UNION ALL
  SELECT {_SHARED}, CAST(0 AS DOUBLE), cbd_congestion_fee, ehail_fee, trip_type,
         ingestion_ts, trip_duration_seconds, 'green', year, month
  FROM green_ranked {_BEST_OF_LANDING}
), versions AS (
  SELECT *, lead(ingestion_ts) OVER (PARTITION BY taxi_type, {_KEY} ORDER BY ingestion_ts) AS superseded_ts,
         coalesce(pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND fare_amount > 0 AND trip_distance > 0, false) AS is_valid
  FROM best
)
"""

TRIP_VERSION_HISTORY_SQL = VERSIONS_CTE + """
SELECT * REPLACE (timezone('UTC', pickup_ts) AS pickup_ts, timezone('UTC', dropoff_ts) AS dropoff_ts) FROM versions
"""

#: Compares the clean trips after each landing with those after the landing before it.
REVENUE_RESTATEMENTS_SQL = VERSIONS_CTE + f""", landings AS (
  SELECT taxi_type, ingestion_ts AS at, lag(ingestion_ts) OVER (PARTITION BY taxi_type ORDER BY ingestion_ts) AS before
  FROM (SELECT DISTINCT taxi_type, ingestion_ts FROM versions)
), state_after AS (
  SELECT l.at, v.* FROM landings l JOIN versions v
    ON v.taxi_type = l.taxi_type AND v.is_valid AND v.ingestion_ts <= l.at AND coalesce(v.superseded_ts > l.at, true)
), state_before AS (
  SELECT l.at, v.* FROM landings l JOIN versions v
    ON v.taxi_type = l.taxi_type AND v.is_valid AND v.ingestion_ts <= l.before AND coalesce(v.superseded_ts > l.before, true)
)
SELECT coalesce(n.taxi_type, o.taxi_type) AS taxi_type, coalesce(n.at, o.at) AS ingestion_ts,
       CAST(coalesce(n.pickup_ts, o.pickup_ts) AS DATE) AS pickup_date,
       count(*) FILTER (o.at IS NULL) AS trips_added, count(*) FILTER (n.at IS NULL) AS trips_removed,
       count(*) FILTER (n.at IS NOT NULL AND o.at IS NOT NULL AND n.total_amount IS DISTINCT FROM o.total_amount) AS trips_restated,
       sum(o.total_amount) AS old_revenue, sum(n.total_amount) AS new_revenue
FROM state_after n FULL JOIN state_before o ON n.at = o.at AND n.taxi_type = o.taxi_type AND {_same('n', 'o')}
GROUP BY 1, 2, 3 HAVING trips_added + trips_removed + trips_restated > 0
"""

REVENUE_SETTLEMENT_CURVE_SQL = VERSIONS_CTE + f""", firsts AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY taxi_type, {_KEY} ORDER BY ingestion_ts) = 1
), changes AS (
  SELECT f.taxi_type, f.ingestion_ts AS start,
         (SELECT min(v.ingestion_ts) FROM versions v
          WHERE v.taxi_type = f.taxi_type AND {_same('v', 'f')} AND v.ingestion_ts > f.ingestion_ts
            AND (NOT v.is_valid OR v.total_amount IS DISTINCT FROM f.total_amount)) AS changed_at
  FROM firsts f WHERE f.is_valid
), ages AS (
  SELECT taxi_type, changed_at IS NOT NULL AS changed,
         CAST(floor((epoch_us(coalesce(changed_at, (SELECT max(ingestion_ts) FROM versions v WHERE v.taxi_type = c.taxi_type)))
                     - epoch_us(start)) / 86400000000) AS INTEGER) AS age_days
  FROM changes c
), steps AS (
  SELECT taxi_type, age_days, count(*) AS changed,
         (SELECT count(*) FROM ages b WHERE b.taxi_type = a.taxi_type AND b.age_days >= a.age_days) AS at_risk
  FROM ages a WHERE changed GROUP BY 1, 2
)
SELECT taxi_type, age_days, at_risk, changed,
       product(1 - changed / at_risk) OVER (PARTITION BY taxi_type ORDER BY age_days) AS share_unchanged
FROM steps
"""

_CHARGES = f"""
  SELECT '{{feed}}' AS taxi_type, {_KEY}, ingestion_ts, fare_amount, total_amount FROM {{feed}}_conformed
  WHERE CAST(fare_amount AS VARCHAR) <> 'nan' AND CAST(total_amount AS VARCHAR) <> 'nan'"""

CHARGE_REVERSAL_PAIRS_SQL = CLEAN_TRIPS_CTE + f""", amounts AS ({_CHARGES.format(feed='yellow')} UNION ALL {_CHARGES.format(feed='green')}
), charges AS (
  SELECT *, count(*) AS charges FROM amounts WHERE total_amount > 0 GROUP BY ALL
), reversals AS (
  SELECT * REPLACE (-fare_amount AS fare_amount, -total_amount AS total_amount), count(*) AS reversals
  FROM amounts WHERE total_amount < 0 GROUP BY ALL
)
SELECT c.taxi_type, c.vendor_id, timezone('UTC', c.pickup_ts) AS pickup_ts, timezone('UTC', c.dropoff_ts) AS dropoff_ts,
       c.pu_location_id, c.do_location_id, c.ingestion_ts, c.fare_amount, c.total_amount, charges, reversals,
       least(charges, reversals) AS pairs,
       EXISTS (FROM trips t WHERE t.taxi_type = c.taxi_type AND {_same('t', 'c')} AND t.ingestion_ts = c.ingestion_ts
               AND t.fare_amount = c.fare_amount AND t.total_amount = c.total_amount) AS still_counted
FROM charges c JOIN reversals r ON c.taxi_type = r.taxi_type AND {_same('c', 'r')}
 AND c.ingestion_ts = r.ingestion_ts AND c.fare_amount = r.fare_amount AND c.total_amount = r.total_amount
"""

ZONE_LABEL_HISTORY_SQL = CLEAN_TRIPS_CTE + """, editions AS (
  SELECT DISTINCT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone, effective_date
  FROM zone_editions QUALIFY ingestion_ts = max(ingestion_ts) OVER (PARTITION BY effective_date)
), dates AS (
  SELECT effective_date, row_number() OVER (ORDER BY effective_date) AS place, lead(effective_date) OVER (ORDER BY effective_date) AS next_date
  FROM (SELECT DISTINCT effective_date FROM zone_editions)
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY location_id, borough, zone, service_zone ORDER BY place) AS run
  FROM editions JOIN dates USING (effective_date)
), periods AS (
  SELECT location_id, borough, zone, service_zone, min(effective_date) AS valid_from,
         CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS valid_to
  FROM runs GROUP BY location_id, borough, zone, service_zone, run
)
SELECT p.*, count(t.taxi_type) AS trip_count, sum(t.total_amount) AS total_trip_revenue
FROM periods p LEFT JOIN trips t ON t.pu_location_id = p.location_id AND CAST(t.pickup_ts AS DATE) >= p.valid_from
 AND (p.valid_to IS NULL OR CAST(t.pickup_ts AS DATE) < p.valid_to)
GROUP BY ALL
"""

#: Lists every hour of every zone and compares it with the same hour of all weeks.
DEMAND_ANOMALIES_SQL = CLEAN_TRIPS_CTE + """, hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS hour_start
), seen AS (
  SELECT pu_location_id AS location_id, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS trips
  FROM trips WHERE pickup_ts >= TIMESTAMP '2024-10-01' AND pickup_ts < TIMESTAMP '2025-04-01' GROUP BY 1, 2
), every AS (
  SELECT z.location_id, h.hour_start, coalesce(s.trips, 0) AS trips
  FROM (SELECT DISTINCT location_id FROM seen) z CROSS JOIN hours h
  LEFT JOIN seen s ON s.location_id IS NOT DISTINCT FROM z.location_id AND s.hour_start = h.hour_start
), based AS (
  SELECT *, median(trips) OVER (PARTITION BY location_id, isodow(hour_start), hour(hour_start)) AS baseline FROM every
), spread AS (
  SELECT *, greatest(1.0, median(abs(trips - baseline)) OVER (PARTITION BY location_id, isodow(hour_start), hour(hour_start))) AS spread FROM based
)
SELECT location_id, timezone('UTC', hour_start) AS hour_start, trips, baseline, spread, (trips - baseline) / spread AS score
FROM spread WHERE abs((trips - baseline) / spread) >= 5
"""
