"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a complete query over the tables ``yellow_trips``,
``green_trips``, ``taxi_zones`` and ``trip_loads`` registered as views.  They
restate the rules independently of the DataFrame code - conform, keep the
latest delivery, validate, align, aggregate - so a test can run both and
compare.  Timestamps are computed on the zone-less meter times and returned
as UTC instants; the zone lookup is stamped with ``ZONE_STAMP_SQL``.
"""

# Stamp the zone lookup receives when a folder of tables is processed as one run.
ZONE_STAMP_SQL = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"

# Conformed, deduplicated and validated trips of both feeds, then the consolidated table.
CLEAN_TRIPS_CTE = f"""
WITH yellow_conformed AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id,
         tpep_pickup_datetime AS pickup_ts,
         tpep_dropoff_datetime AS dropoff_ts,
         CAST(passenger_count AS INTEGER) AS passenger_count,
         trip_distance,
         CAST(RatecodeID AS INTEGER) AS ratecode_id,
         store_and_fwd_flag,
         PULocationID AS pu_location_id,
         DOLocationID AS do_location_id,
         CAST(payment_type AS INTEGER) AS payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge,
         Airport_fee AS airport_fee,
         cbd_congestion_fee, ingestion_ts, year, month,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_seconds
  FROM yellow_trips
), yellow_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id
    ORDER BY ingestion_ts DESC NULLS LAST, fare_amount DESC NULLS LAST,
             total_amount DESC NULLS LAST, trip_distance DESC NULLS LAST,
             vendor_id DESC NULLS LAST, pickup_ts DESC NULLS LAST, dropoff_ts DESC NULLS LAST,
             passenger_count DESC NULLS LAST, ratecode_id DESC NULLS LAST,
             store_and_fwd_flag DESC NULLS LAST, pu_location_id DESC NULLS LAST,
             do_location_id DESC NULLS LAST, payment_type DESC NULLS LAST, extra DESC NULLS LAST,
             mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST,
             improvement_surcharge DESC NULLS LAST, congestion_surcharge DESC NULLS LAST,
             airport_fee DESC NULLS LAST, cbd_congestion_fee DESC NULLS LAST,
             year DESC NULLS LAST, month DESC NULLS LAST, trip_duration_seconds DESC NULLS LAST
  ) AS delivery_rank
  FROM yellow_conformed
), yellow_dedup AS (
  SELECT * EXCLUDE (delivery_rank) FROM yellow_ranked WHERE delivery_rank = 1
), yellow_silver AS (
  SELECT * FROM yellow_dedup
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND fare_amount > 0 AND trip_distance > 0
), green_conformed AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id,
         lpep_pickup_datetime AS pickup_ts,
         lpep_dropoff_datetime AS dropoff_ts,
         store_and_fwd_flag,
         CAST(RatecodeID AS INTEGER) AS ratecode_id,
         PULocationID AS pu_location_id,
         DOLocationID AS do_location_id,
         CAST(passenger_count AS INTEGER) AS passenger_count,
         trip_distance, fare_amount, extra, mta_tax, tip_amount, ehail_fee, tolls_amount,
         improvement_surcharge, total_amount,
         CAST(payment_type AS INTEGER) AS payment_type,
         CAST(trip_type AS INTEGER) AS trip_type,
         congestion_surcharge, cbd_congestion_fee, ingestion_ts, year, month,
         date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime) AS trip_duration_seconds
  FROM green_trips
), green_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id
    ORDER BY ingestion_ts DESC NULLS LAST, fare_amount DESC NULLS LAST,
             total_amount DESC NULLS LAST, trip_distance DESC NULLS LAST,
             vendor_id DESC NULLS LAST, pickup_ts DESC NULLS LAST, dropoff_ts DESC NULLS LAST,
             store_and_fwd_flag DESC NULLS LAST, ratecode_id DESC NULLS LAST,
             pu_location_id DESC NULLS LAST, do_location_id DESC NULLS LAST,
             passenger_count DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST,
             tip_amount DESC NULLS LAST, ehail_fee DESC NULLS LAST, tolls_amount DESC NULLS LAST,
             improvement_surcharge DESC NULLS LAST, payment_type DESC NULLS LAST,
             trip_type DESC NULLS LAST, congestion_surcharge DESC NULLS LAST,
             cbd_congestion_fee DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST,
             trip_duration_seconds DESC NULLS LAST
  ) AS delivery_rank
  FROM green_conformed
), green_dedup AS (
  SELECT * EXCLUDE (delivery_rank) FROM green_ranked WHERE delivery_rank = 1
), green_silver AS (
  SELECT * FROM green_dedup
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND fare_amount > 0 AND trip_distance > 0
), trips AS (
  SELECT vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, ratecode_id,
         store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, airport_fee, cbd_congestion_fee,
         CAST(0.0 AS DOUBLE) AS ehail_fee, CAST(0 AS INTEGER) AS trip_type,
         ingestion_ts, trip_duration_seconds, 'yellow' AS taxi_type, year, month
  FROM yellow_silver
  UNION ALL
  SELECT vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, ratecode_id,
         store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, CAST(0.0 AS DOUBLE) AS airport_fee, cbd_congestion_fee,
         ehail_fee, trip_type, ingestion_ts, trip_duration_seconds, 'green' AS taxi_type, year, month
  FROM green_silver
), zones AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
         service_zone, {ZONE_STAMP_SQL} AS ingestion_ts
  FROM taxi_zones
), labelled AS (
  SELECT t.*, pz.borough AS pu_borough, pz.zone AS pu_zone, pz.service_zone AS pu_service_zone,
         dz.borough AS do_borough, dz.zone AS do_zone, dz.service_zone AS do_service_zone
  FROM trips t
  LEFT JOIN zones pz ON t.pu_location_id = pz.location_id
  LEFT JOIN zones dz ON t.do_location_id = dz.location_id
), revenue_fact AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date, taxi_type,
         count(*) AS trip_count,
         sum(total_amount) AS total_trip_revenue, avg(total_amount) AS avg_revenue_per_trip,
         sum(tip_amount) AS total_tips, avg(tip_amount) AS avg_tip_per_trip,
         sum(trip_distance) AS total_trip_distance, avg(trip_distance) AS avg_trip_distance,
         CAST(sum(trip_duration_seconds) AS BIGINT) AS total_trip_duration,
         avg(trip_duration_seconds) AS avg_trip_duration
  FROM trips GROUP BY 1, 2
), demand_groups AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_day,
         CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
         CAST(isodow(pickup_ts) AS INTEGER) AS pickup_weekday_iso,
         taxi_type, pu_location_id, do_location_id,
         count(*) AS trip_count,
         sum(trip_distance) AS total_trip_distance,
         CAST(sum(trip_duration_seconds) AS BIGINT) AS total_trip_duration,
         CAST(sum(passenger_count) AS BIGINT) AS total_passenger_count,
         avg(trip_distance) AS avg_trip_distance,
         avg(trip_duration_seconds) AS avg_trip_duration,
         avg(passenger_count) AS avg_passenger_count
  FROM trips GROUP BY 1, 2, 3, 4, 5, 6
), demand_fact AS (
  SELECT d.pickup_day, d.pickup_hour, d.pickup_weekday_iso, d.taxi_type, d.pu_location_id,
         d.do_location_id, d.trip_count, d.total_trip_distance, d.total_trip_duration,
         d.total_passenger_count,
         pz.borough AS pu_borough, pz.zone AS pu_zone, pz.service_zone AS pu_service_zone,
         dz.borough AS do_borough, dz.zone AS do_zone, dz.service_zone AS do_service_zone,
         d.avg_trip_distance, d.avg_trip_duration, d.avg_passenger_count
  FROM demand_groups d
  LEFT JOIN zones pz ON d.pu_location_id = pz.location_id
  LEFT JOIN zones dz ON d.do_location_id = dz.location_id
)
"""

_UTC = "timezone('UTC', {c}) AS {c}"


def _utc(*cols: str) -> str:
    return ", ".join(_UTC.format(c=c) for c in cols)


SILVER_YELLOW_SQL = CLEAN_TRIPS_CTE + f"""
SELECT vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, passenger_count, trip_distance, ratecode_id,
       store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, cbd_congestion_fee, ingestion_ts, year, month,
       trip_duration_seconds
FROM yellow_silver
"""

SILVER_GREEN_SQL = CLEAN_TRIPS_CTE + f"""
SELECT vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, store_and_fwd_flag, ratecode_id,
       pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, extra,
       mta_tax, tip_amount, ehail_fee, tolls_amount, improvement_surcharge, total_amount,
       payment_type, trip_type, congestion_surcharge, cbd_congestion_fee, ingestion_ts, year,
       month, trip_duration_seconds
FROM green_silver
"""

CONFORMED_ZONES_SQL = CLEAN_TRIPS_CTE + "SELECT location_id, borough, zone, service_zone, ingestion_ts FROM zones"

CONSOLIDATED_TRIPS_SQL = CLEAN_TRIPS_CTE + f"""
SELECT vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, passenger_count, trip_distance, ratecode_id,
       store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, cbd_congestion_fee, ehail_fee, trip_type, ingestion_ts,
       trip_duration_seconds, taxi_type, year, month
FROM trips
"""

TRIPS_WITH_ZONES_SQL = CLEAN_TRIPS_CTE + f"""
SELECT vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, passenger_count, trip_distance, ratecode_id,
       store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, cbd_congestion_fee, ehail_fee, trip_type, ingestion_ts,
       trip_duration_seconds, taxi_type, year, month, pu_borough, pu_zone, pu_service_zone,
       do_borough, do_zone, do_service_zone
FROM labelled
"""

DAILY_REVENUE_SQL = CLEAN_TRIPS_CTE + "SELECT * FROM revenue_fact"

SORTED_DAILY_REVENUE_SQL = CLEAN_TRIPS_CTE + "SELECT * FROM revenue_fact ORDER BY pickup_date, taxi_type"

DAILY_REVENUE_JANUARY_SQL = CLEAN_TRIPS_CTE + """
SELECT * FROM revenue_fact WHERE pickup_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
"""

HOURLY_DEMAND_SQL = CLEAN_TRIPS_CTE + """
SELECT * EXCLUDE (avg_trip_distance, avg_trip_duration, avg_passenger_count) FROM demand_fact
"""

HOURLY_DEMAND_JANUARY_SQL = CLEAN_TRIPS_CTE + """
SELECT * EXCLUDE (avg_trip_distance, avg_trip_duration, avg_passenger_count) FROM demand_fact
WHERE pickup_day BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
"""

HOURLY_DEMAND_WITH_AVERAGES_SQL = CLEAN_TRIPS_CTE + "SELECT * FROM demand_fact"

ZONE_DIMENSION_SQL = CONFORMED_ZONES_SQL

VENDOR_DAILY_REVENUE_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, taxi_type, vendor_id, count(*) AS trip_count,
       sum(total_amount) AS total_revenue, sum(tip_amount) AS total_tips
FROM trips GROUP BY 1, 2, 3
"""

PAYMENT_MIX_DAILY_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, taxi_type, payment_type, count(*) AS trip_count,
       sum(total_amount) AS total_revenue, sum(tip_amount) AS total_tips
FROM trips GROUP BY 1, 2, 3
"""

BOROUGH_DAILY_REVENUE_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(t.pickup_ts AS DATE) AS pickup_date, t.taxi_type, z.borough AS pu_borough,
       count(*) AS trip_count, sum(t.total_amount) AS total_revenue,
       avg(t.total_amount) AS avg_revenue
FROM trips t LEFT JOIN zones z ON t.pu_location_id = z.location_id
GROUP BY 1, 2, 3
"""

WEEKLY_REVENUE_BY_BOROUGH_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(date_trunc('week', CAST(t.pickup_ts AS DATE)) AS DATE) AS week_start, t.taxi_type,
       z.borough AS pu_borough, count(*) AS trip_count, sum(t.total_amount) AS total_revenue,
       avg(t.total_amount) AS avg_revenue
FROM trips t LEFT JOIN zones z ON t.pu_location_id = z.location_id
GROUP BY 1, 2, 3
"""

FARE_BREAKDOWN_MONTHLY_SQL = CLEAN_TRIPS_CTE + """
, gaps AS (
  SELECT *, total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
         + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
         + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(cbd_congestion_fee, 0)
         + coalesce(ehail_fee, 0)) AS gap
  FROM trips)
SELECT CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(month(pickup_ts) AS INTEGER) AS pickup_month, taxi_type,
       count(*) AS trip_count, sum(total_amount) AS total_amount, sum(fare_amount) AS fare_amount,
       sum(extra) AS extra, sum(mta_tax) AS mta_tax, sum(tip_amount) AS tip_amount,
       sum(tolls_amount) AS tolls_amount, sum(improvement_surcharge) AS improvement_surcharge,
       sum(congestion_surcharge) AS congestion_surcharge, sum(airport_fee) AS airport_fee,
       sum(cbd_congestion_fee) AS cbd_congestion_fee, sum(ehail_fee) AS ehail_fee,
       count(*) FILTER (CAST(gap AS VARCHAR) = 'nan' OR abs(gap) > 0.005) AS mismatched_trips,
       coalesce(round(sum(gap), 2), 0) AS unexplained_amount
FROM gaps GROUP BY 1, 2, 3
"""

ZONE_HOURLY_BALANCE_SQL = CLEAN_TRIPS_CTE + """
, events AS (
  SELECT date_trunc('hour', pickup_ts) AS hour_start, taxi_type, pu_location_id AS location_id, 1 AS d, 0 AS a FROM trips
  UNION ALL
  SELECT date_trunc('hour', dropoff_ts), taxi_type, do_location_id, 0, 1 FROM trips),
hours AS (SELECT hour_start, taxi_type, location_id, sum(d) AS departures, sum(a) AS arrivals FROM events GROUP BY 1, 2, 3)
SELECT hour_start, taxi_type, location_id, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(sum(arrivals - departures) OVER (
         PARTITION BY taxi_type, location_id, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS day_balance
FROM hours
"""

TRIPS_IN_PROGRESS_HOURLY_SQL = CLEAN_TRIPS_CTE + """
, parts AS (
  SELECT taxi_type, h AS hour_start, greatest(pickup_ts, h) AS a, least(dropoff_ts, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT taxi_type, pickup_ts, dropoff_ts,
               unnest(range(date_trunc('hour', pickup_ts), dropoff_ts, INTERVAL 1 HOUR)) AS h
        FROM trips WHERE dropoff_ts > pickup_ts)),
steps AS (
  SELECT taxi_type, hour_start, moment, sum(change) AS change FROM (
    SELECT taxi_type, hour_start, a AS moment, 1 AS change FROM parts UNION ALL SELECT taxi_type, hour_start, b, -1 FROM parts)
  GROUP BY 1, 2, 3),
counts AS (SELECT taxi_type, hour_start, sum(change) OVER (PARTITION BY taxi_type, hour_start ORDER BY moment) AS n FROM steps),
lengths AS (SELECT taxi_type, hour_start, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS avg_trips FROM parts GROUP BY 1, 2)
SELECT c.hour_start, c.taxi_type, CAST(max(c.n) AS BIGINT) AS peak_trips, CAST(any_value(l.avg_trips) AS DOUBLE) AS avg_trips
FROM counts c JOIN lengths l USING (taxi_type, hour_start) GROUP BY 1, 2
"""

BOROUGH_FLOW_MONTHLY_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
       pu_borough, do_borough, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_trip_distance
FROM labelled GROUP BY 1, 2, 3, 4
"""

SERVICE_ZONE_REVENUE_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(year(t.pickup_ts) AS INTEGER) AS pickup_year, CAST(month(t.pickup_ts) AS INTEGER) AS pickup_month,
       t.taxi_type, z.service_zone AS pu_service_zone, count(*) AS trip_count,
       sum(t.total_amount) AS total_revenue, sum(t.airport_fee) AS airport_fees
FROM trips t LEFT JOIN zones z ON t.pu_location_id = z.location_id
GROUP BY 1, 2, 3, 4
"""

MONTHLY_REVENUE_ROLLUP_SQL = CLEAN_TRIPS_CTE + """
SELECT CASE WHEN grouping(taxi_type) = 0 THEN 'feed_month'
            WHEN grouping(pickup_year) = 0 THEN 'month' ELSE 'all' END AS level,
       pickup_year, pickup_month, taxi_type, count(*) AS trip_count,
       sum(total_amount) AS total_revenue
FROM (SELECT CAST(year(pickup_ts) AS INTEGER) AS pickup_year,
             CAST(month(pickup_ts) AS INTEGER) AS pickup_month, taxi_type, total_amount FROM trips)
GROUP BY GROUPING SETS ((pickup_year, pickup_month, taxi_type), (pickup_year, pickup_month), ())
"""

REVENUE_ROLLING_7DAY_SQL = CLEAN_TRIPS_CTE + """
SELECT a.pickup_date, a.taxi_type, a.total_trip_revenue AS day_revenue,
       sum(b.total_trip_revenue) AS rolling_7day_revenue,
       CAST(sum(b.trip_count) AS BIGINT) AS rolling_7day_trips
FROM revenue_fact a JOIN revenue_fact b
  ON a.taxi_type = b.taxi_type AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.taxi_type, a.total_trip_revenue
"""

REVENUE_DAY_OVER_DAY_SQL = CLEAN_TRIPS_CTE + """
SELECT a.pickup_date, a.taxi_type, a.total_trip_revenue AS revenue,
       b.total_trip_revenue AS prev_revenue,
       a.total_trip_revenue - b.total_trip_revenue AS change,
       CASE WHEN b.total_trip_revenue <> 0
            THEN (a.total_trip_revenue - b.total_trip_revenue) / b.total_trip_revenue END AS change_ratio
FROM revenue_fact a LEFT JOIN revenue_fact b
  ON a.taxi_type = b.taxi_type AND b.pickup_date = a.pickup_date - INTERVAL 1 DAY
"""

TOP_PICKUP_ZONES_DAILY_SQL = CLEAN_TRIPS_CTE + """
, counts AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date, taxi_type, pu_location_id, count(*) AS trip_count
  FROM trips GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, sum(trip_count) OVER (PARTITION BY pickup_date, taxi_type) AS day_trips FROM counts
)
SELECT pickup_date, taxi_type,
       CAST(row_number() OVER (PARTITION BY pickup_date, taxi_type
                               ORDER BY trip_count DESC, pu_location_id) AS INTEGER) AS rank,
       pu_location_id, trip_count, trip_count / day_trips AS share
FROM ranked WHERE pu_location_id IS NOT NULL
QUALIFY rank <= 10
"""

TOP_ZONE_PAIRS_MONTHLY_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
       CAST(row_number() OVER (PARTITION BY year(pickup_ts), month(pickup_ts)
                               ORDER BY count(*) DESC, pu_location_id, do_location_id) AS INTEGER) AS rank,
       pu_location_id, do_location_id, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY year(pickup_ts), month(pickup_ts), pu_location_id, do_location_id
QUALIFY rank <= 20
"""

BUSIEST_HOUR_PER_DAY_SQL = CLEAN_TRIPS_CTE + """
, hourly AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date, taxi_type, CAST(hour(pickup_ts) AS INTEGER) AS h,
         count(*) AS n
  FROM trips GROUP BY 1, 2, 3
)
SELECT pickup_date, taxi_type,
       arg_max(h, n * 100 - h) AS peak_hour, max(n) AS peak_trips, CAST(sum(n) AS BIGINT) AS day_trips
FROM hourly GROUP BY 1, 2
"""

WEEKDAY_HOUR_PROFILE_SQL = CLEAN_TRIPS_CTE + """
, slots AS (
  SELECT taxi_type, CAST(isodow(pickup_ts) AS INTEGER) AS pickup_weekday_iso,
         CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS trip_count
  FROM trips GROUP BY 1, 2, 3
), days AS (
  SELECT taxi_type, CAST(isodow(pickup_ts) AS INTEGER) AS pickup_weekday_iso,
         count(DISTINCT CAST(pickup_ts AS DATE)) AS days
  FROM trips GROUP BY 1, 2
)
SELECT s.taxi_type, s.pickup_weekday_iso, s.pickup_hour, s.trip_count, d.days,
       s.trip_count / d.days AS avg_trips_per_day
FROM slots s JOIN days d USING (taxi_type, pickup_weekday_iso)
"""

PICKUP_ZONE_HOURLY_DEMAND_SQL = CLEAN_TRIPS_CTE + """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
       taxi_type, pu_location_id, count(*) AS trip_count,
       CAST(sum(passenger_count) AS BIGINT) AS total_passenger_count,
       count(DISTINCT do_location_id) AS dropoff_zones
FROM trips GROUP BY 1, 2, 3, 4
"""

DURATION_PERCENTILES_BY_BOROUGH_SQL = CLEAN_TRIPS_CTE + """
, b AS (
  SELECT t.taxi_type, z.borough AS pu_borough, t.trip_duration_seconds AS d
  FROM trips t LEFT JOIN zones z ON t.pu_location_id = z.location_id
), ranked AS (
  SELECT taxi_type, pu_borough, d,
         row_number() OVER (PARTITION BY taxi_type, pu_borough ORDER BY d) AS pos,
         count(*) OVER (PARTITION BY taxi_type, pu_borough) AS n
  FROM b
)
SELECT taxi_type, pu_borough, max(n) AS trip_count,
       min(CASE WHEN pos * 100 >= n * 50 THEN d END) AS p50_duration,
       min(CASE WHEN pos * 100 >= n * 90 THEN d END) AS p90_duration
FROM ranked GROUP BY 1, 2
"""

DISTANCE_HISTOGRAM_SQL = CLEAN_TRIPS_CTE + """
, buckets AS (
  SELECT taxi_type,
         CASE WHEN lower(CAST(trip_distance AS VARCHAR)) = 'nan' THEN NULL WHEN trip_distance >= 20 THEN 20
              ELSE CAST(floor(trip_distance) AS INTEGER) END AS bucket
  FROM trips
)
SELECT taxi_type, bucket, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS share
FROM buckets GROUP BY 1, 2
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = CLEAN_TRIPS_CTE + """
SELECT taxi_type, passenger_count, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS share
FROM trips GROUP BY 1, 2
"""

FEED_SOURCES_PRESENT_SQL = CLEAN_TRIPS_CTE + "SELECT DISTINCT taxi_type FROM trips"

NEGATIVE_DURATION_TRIPS_SQL = CLEAN_TRIPS_CTE + f"""
SELECT taxi_type, vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, pu_location_id, do_location_id,
       trip_duration_seconds, trip_distance, total_amount, year, month
FROM trips WHERE trip_duration_seconds <= 0
"""

LATE_TRIP_REPORT_SQL = CLEAN_TRIPS_CTE + """
SELECT taxi_type, year, month, CAST(year(pickup_ts) AS INTEGER) AS pickup_year,
       CAST(month(pickup_ts) AS INTEGER) AS pickup_month, count(*) AS trip_count,
       timezone('UTC', min(pickup_ts)) AS min_pickup_ts, timezone('UTC', max(pickup_ts)) AS max_pickup_ts
FROM trips
WHERE year(pickup_ts) <> year OR month(pickup_ts) <> month
GROUP BY 1, 2, 3, 4, 5
"""

UNKNOWN_ZONE_IDS_SQL = CLEAN_TRIPS_CTE + """
, roles AS (
  SELECT taxi_type, 'pickup' AS role, pu_location_id AS location_id, pickup_ts FROM trips
  UNION ALL
  SELECT taxi_type, 'dropoff' AS role, do_location_id AS location_id, pickup_ts FROM trips
)
SELECT taxi_type, role, location_id, count(*) AS trip_count,
       timezone('UTC', min(pickup_ts)) AS first_pickup_ts, timezone('UTC', max(pickup_ts)) AS last_pickup_ts
FROM roles r
WHERE NOT EXISTS (SELECT 1 FROM zones z WHERE z.location_id = r.location_id)
GROUP BY 1, 2, 3
"""

ZONE_DIM_DUPLICATES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, count(*) AS listings,
       count(DISTINCT (Borough, Zone, service_zone)) AS distinct_labels,
       list_sort(list_distinct(list(Zone) FILTER (WHERE Zone IS NOT NULL))) AS zones
FROM taxi_zones GROUP BY 1 HAVING count(*) >= 2
"""

FACT_RECONCILIATION_SQL = CLEAN_TRIPS_CTE + """
, rolled AS (
  SELECT pickup_day AS pickup_date, taxi_type, CAST(sum(trip_count) AS BIGINT) AS demand_trips,
         sum(total_trip_distance) AS demand_distance,
         CAST(sum(total_trip_duration) AS BIGINT) AS demand_duration
  FROM demand_groups GROUP BY 1, 2
)
SELECT coalesce(r.pickup_date, d.pickup_date) AS pickup_date, coalesce(r.taxi_type, d.taxi_type) AS taxi_type,
       r.trip_count AS revenue_trips, d.demand_trips, r.total_trip_distance AS revenue_distance,
       d.demand_distance, r.total_trip_duration AS revenue_duration, d.demand_duration,
       coalesce(r.pickup_date IS NOT NULL AND d.pickup_date IS NOT NULL
         AND r.trip_count IS NOT DISTINCT FROM d.demand_trips
         AND r.total_trip_duration IS NOT DISTINCT FROM d.demand_duration
         AND ((r.total_trip_distance IS NULL AND d.demand_distance IS NULL)
              OR (lower(CAST(r.total_trip_distance AS VARCHAR)) = 'nan' AND lower(CAST(d.demand_distance AS VARCHAR)) = 'nan')
              OR abs(r.total_trip_distance - d.demand_distance)
                 <= 1e-9 * greatest(abs(r.total_trip_distance), abs(d.demand_distance))), false) AS matches
FROM revenue_fact r FULL OUTER JOIN rolled d ON r.pickup_date = d.pickup_date AND r.taxi_type = d.taxi_type
"""

# Delivery audits: every delivery, conformed and ranked, of both feeds.
DELIVERIES_CTE = CLEAN_TRIPS_CTE + """
, deliveries AS (
  SELECT 'yellow' AS taxi_type, vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id,
         ingestion_ts, year, month, fare_amount, total_amount, trip_distance, tip_amount,
         passenger_count, delivery_rank,
         md5(CAST(struct_pack(vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, ratecode_id,
             store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax,
             tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
             airport_fee, cbd_congestion_fee, ingestion_ts, year, month) AS VARCHAR)) AS row_hash
  FROM yellow_ranked
  UNION ALL
  SELECT 'green', vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id,
         ingestion_ts, year, month, fare_amount, total_amount, trip_distance, tip_amount,
         passenger_count, delivery_rank,
         md5(CAST(struct_pack(vendor_id, pickup_ts, dropoff_ts, store_and_fwd_flag, ratecode_id,
             pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, extra, mta_tax,
             tip_amount, ehail_fee, tolls_amount, improvement_surcharge, total_amount, payment_type,
             trip_type, congestion_surcharge, cbd_congestion_fee, ingestion_ts, year, month) AS VARCHAR))
  FROM green_ranked
), per_trip AS (
  SELECT taxi_type, vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id,
         count(*) AS deliveries, count(DISTINCT ingestion_ts) AS landings, max(ingestion_ts) AS latest_ts
  FROM deliveries GROUP BY 1, 2, 3, 4, 5, 6
), winners AS (
  SELECT d.*, p.deliveries, p.landings
  FROM deliveries d JOIN per_trip p
    ON d.taxi_type = p.taxi_type
   AND d.vendor_id IS NOT DISTINCT FROM p.vendor_id AND d.pickup_ts IS NOT DISTINCT FROM p.pickup_ts
   AND d.dropoff_ts IS NOT DISTINCT FROM p.dropoff_ts
   AND d.pu_location_id IS NOT DISTINCT FROM p.pu_location_id
   AND d.do_location_id IS NOT DISTINCT FROM p.do_location_id
  WHERE d.delivery_rank = 1
)
"""

DEDUPLICATED_TRIPS_SQL = DELIVERIES_CTE + f"""
SELECT taxi_type, vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, pu_location_id, do_location_id,
       ingestion_ts, year, month, fare_amount, total_amount, trip_distance, deliveries, landings
FROM winners
"""

TIED_DELIVERIES_SQL = DELIVERIES_CTE + f"""
, latest AS (
  SELECT d.* FROM deliveries d JOIN per_trip p
    ON d.taxi_type = p.taxi_type
   AND d.vendor_id IS NOT DISTINCT FROM p.vendor_id AND d.pickup_ts IS NOT DISTINCT FROM p.pickup_ts
   AND d.dropoff_ts IS NOT DISTINCT FROM p.dropoff_ts
   AND d.pu_location_id IS NOT DISTINCT FROM p.pu_location_id
   AND d.do_location_id IS NOT DISTINCT FROM p.do_location_id
   AND d.ingestion_ts = p.latest_ts
)
SELECT taxi_type, vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, pu_location_id, do_location_id,
       ingestion_ts, count(*) AS tied_rows, count(DISTINCT row_hash) AS distinct_versions,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM latest GROUP BY taxi_type, vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, ingestion_ts
HAVING count(*) >= 2
"""

INVALID_TRIP_QUARANTINE_SQL = DELIVERIES_CTE + f"""
SELECT taxi_type, vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, pu_location_id, do_location_id,
       ingestion_ts, year, month, fare_amount, trip_distance, total_amount,
       CASE WHEN pickup_ts IS NULL THEN 'missing_pickup'
            WHEN dropoff_ts IS NULL THEN 'missing_dropoff'
            WHEN NOT coalesce(fare_amount > 0, false) THEN 'fare_not_positive'
            ELSE 'distance_not_positive' END AS reason
FROM winners
WHERE NOT coalesce(pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND fare_amount > 0
                   AND trip_distance > 0, false)
"""

AUDIT_ROW_COUNTS_SQL = DELIVERIES_CTE + """
, tied AS (
  SELECT d.taxi_type, count(*) AS n FROM deliveries d JOIN per_trip p
    ON d.taxi_type = p.taxi_type
   AND d.vendor_id IS NOT DISTINCT FROM p.vendor_id AND d.pickup_ts IS NOT DISTINCT FROM p.pickup_ts
   AND d.dropoff_ts IS NOT DISTINCT FROM p.dropoff_ts
   AND d.pu_location_id IS NOT DISTINCT FROM p.pu_location_id
   AND d.do_location_id IS NOT DISTINCT FROM p.do_location_id
   AND d.ingestion_ts = p.latest_ts
  WHERE d.delivery_rank = 2
  GROUP BY 1
), stages AS (
  SELECT taxi_type, CAST(sum(deliveries) AS BIGINT) AS landed_rows, count(*) AS dedup_rows,
         count(*) FILTER (WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL) AS with_times,
         count(*) FILTER (WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
                          AND fare_amount > 0 AND trip_distance > 0) AS valid_rows
  FROM winners GROUP BY 1
)
SELECT s.taxi_type, s.landed_rows, s.dedup_rows, s.with_times, s.valid_rows,
       s.dedup_rows - s.valid_rows AS dropped_rows, coalesce(t.n, 0) AS tied_trips
FROM stages s LEFT JOIN tied t USING (taxi_type)
"""

LOAD_RECONCILIATION_SQL = DELIVERIES_CTE + """
, landed AS (
  SELECT 'yellow' AS feed, ingestion_ts, count(*) AS n FROM yellow_trips GROUP BY 1, 2
  UNION ALL
  SELECT 'green', ingestion_ts, count(*) FROM green_trips GROUP BY 1, 2
), won AS (
  SELECT taxi_type AS feed, ingestion_ts, count(*) AS w,
         count(*) FILTER (WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
                          AND fare_amount > 0 AND trip_distance > 0) AS v
  FROM winners GROUP BY 1, 2
)
SELECT l.load_id, l.feed, l.year, l.month, l.ingestion_ts,
       coalesce(a.n, 0) AS rows_landed, coalesce(w.w, 0) AS winning_trips, coalesce(w.v, 0) AS valid_trips
FROM trip_loads l
LEFT JOIN landed a ON a.feed = l.feed AND a.ingestion_ts = l.ingestion_ts
LEFT JOIN won w ON w.feed = l.feed AND w.ingestion_ts = l.ingestion_ts
"""

REDELIVERY_CORRECTIONS_SQL = DELIVERIES_CTE + f"""
, best AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (
      PARTITION BY taxi_type, vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, ingestion_ts
      ORDER BY delivery_rank) AS r
    FROM deliveries d) WHERE r = 1
), paired AS (
  SELECT *, row_number() OVER w AS landing_rank,
         lead(ingestion_ts) OVER w AS old_ts, lead(fare_amount) OVER w AS old_fare,
         lead(tip_amount) OVER w AS old_tip, lead(total_amount) OVER w AS old_total,
         lead(passenger_count) OVER w AS old_pax
  FROM best
  WINDOW w AS (PARTITION BY taxi_type, vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id
               ORDER BY ingestion_ts DESC)
)
SELECT taxi_type, vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, pu_location_id, do_location_id,
       old_ts AS old_ingestion_ts, ingestion_ts AS new_ingestion_ts,
       old_fare AS old_fare_amount, fare_amount AS new_fare_amount,
       old_tip AS old_tip_amount, tip_amount AS new_tip_amount,
       old_total AS old_total_amount, total_amount AS new_total_amount,
       old_pax AS old_passenger_count, passenger_count AS new_passenger_count,
       coalesce(pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND fare_amount > 0
                AND trip_distance > 0, false) AS new_is_valid
FROM paired
WHERE landing_rank = 1 AND old_ts IS NOT NULL
  AND (fare_amount IS DISTINCT FROM old_fare OR tip_amount IS DISTINCT FROM old_tip
       OR total_amount IS DISTINCT FROM old_total OR passenger_count IS DISTINCT FROM old_pax)
"""

BRONZE_DUPLICATE_ROWS_SQL = """
SELECT 'yellow' AS taxi_type, ingestion_ts, year, month, count(*) AS rows,
       count(DISTINCT md5(CAST(y AS VARCHAR))) AS distinct_rows,
       count(*) - count(DISTINCT md5(CAST(y AS VARCHAR))) AS extra_copies,
       count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID))
         AS distinct_keys
FROM yellow_trips y GROUP BY 2, 3, 4
UNION ALL
SELECT 'green', ingestion_ts, year, month, count(*),
       count(DISTINCT md5(CAST(g AS VARCHAR))),
       count(*) - count(DISTINCT md5(CAST(g AS VARCHAR))),
       count(DISTINCT (VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID))
FROM green_trips g GROUP BY 2, 3, 4
"""

MONTHLY_NULL_DRIFT_SQL = """
WITH y AS (
  UNPIVOT (SELECT year, month, count(*) AS row_count, count(COLUMNS(* EXCLUDE (ingestion_ts, year, month)))
           FROM yellow_trips GROUP BY year, month)
  ON COLUMNS(* EXCLUDE (year, month, row_count)) INTO NAME column_name VALUE non_null_count
), g AS (
  UNPIVOT (SELECT year, month, count(*) AS row_count, count(COLUMNS(* EXCLUDE (ingestion_ts, year, month)))
           FROM green_trips GROUP BY year, month)
  ON COLUMNS(* EXCLUDE (year, month, row_count)) INTO NAME column_name VALUE non_null_count
)
SELECT 'yellow' AS taxi_type, year, month, column_name, row_count, non_null_count,
       1 - non_null_count / row_count AS null_share FROM y
UNION ALL
SELECT 'green', year, month, column_name, row_count, non_null_count, 1 - non_null_count / row_count FROM g
"""

# Numeric (int, bigint, double) columns of each landed trip table, in stored order.
YELLOW_NUMERIC_COLUMNS = (
    "VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "cbd_congestion_fee", "year", "month",
)
GREEN_NUMERIC_COLUMNS = (
    "VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
    "cbd_congestion_fee", "year", "month",
)


def _profile(table: str, columns) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS count, "
        f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
        f"min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max FROM {table}"
        for c in columns
    )


PROFILE_TRIP_COLUMNS_SQL = (
    _profile("yellow_trips", YELLOW_NUMERIC_COLUMNS) + "\nUNION ALL\n" + _profile("green_trips", GREEN_NUMERIC_COLUMNS)
)

LANDED_YELLOW_SQL = "SELECT * FROM yellow_trips"

CONFORMED_YELLOW_SQL = CLEAN_TRIPS_CTE + f"""
SELECT vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, passenger_count, trip_distance, ratecode_id,
       store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, cbd_congestion_fee, ingestion_ts, year, month,
       trip_duration_seconds
FROM yellow_conformed
"""

CONFORMED_GREEN_SQL = CLEAN_TRIPS_CTE + f"""
SELECT vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, store_and_fwd_flag, ratecode_id,
       pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, extra,
       mta_tax, tip_amount, ehail_fee, tolls_amount, improvement_surcharge, total_amount,
       payment_type, trip_type, congestion_surcharge, cbd_congestion_fee, ingestion_ts, year,
       month, trip_duration_seconds
FROM green_conformed
"""

_YELLOW_CONFORMED_COLUMNS = f"""
SELECT vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, passenger_count, trip_distance, ratecode_id,
       store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, cbd_congestion_fee, ingestion_ts, year, month,
       trip_duration_seconds
"""

LATEST_YELLOW_DELIVERIES_SQL = CLEAN_TRIPS_CTE + _YELLOW_CONFORMED_COLUMNS + "FROM yellow_dedup"

LATEST_YELLOW_WITH_TIMES_SQL = (
    CLEAN_TRIPS_CTE
    + _YELLOW_CONFORMED_COLUMNS
    + "FROM yellow_dedup WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL"
)

PICKUP_ZONE_DIMENSION_SQL = """
SELECT CAST(LocationID AS INTEGER) AS pu_location_id, Borough AS pu_borough, Zone AS pu_zone,
       service_zone AS pu_service_zone
FROM taxi_zones
"""

HOURLY_DEMAND_GROUPS_SQL = CLEAN_TRIPS_CTE + """
SELECT pickup_day, pickup_hour, pickup_weekday_iso, taxi_type, pu_location_id, do_location_id,
       trip_count, total_trip_distance, total_trip_duration, total_passenger_count
FROM demand_groups
"""

DEMAND_WITH_PICKUP_LABELS_SQL = CLEAN_TRIPS_CTE + """
SELECT d.pu_location_id, d.pickup_day, d.pickup_hour, d.pickup_weekday_iso, d.taxi_type, d.do_location_id,
       d.trip_count, d.total_trip_distance, d.total_trip_duration, d.total_passenger_count,
       z.borough AS pu_borough, z.zone AS pu_zone, z.service_zone AS pu_service_zone
FROM demand_groups d LEFT JOIN zones z ON d.pu_location_id = z.location_id
"""

TRIP_CALENDAR_SQL = CLEAN_TRIPS_CTE + f"""
SELECT taxi_type, vendor_id, {_utc('pickup_ts', 'dropoff_ts')}, pu_location_id, do_location_id,
       trip_duration_seconds, CAST(pickup_ts AS DATE) AS pickup_date,
       CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, CAST(isodow(pickup_ts) AS INTEGER) AS pickup_weekday_iso
FROM trips
"""


def _inventory(source: str, zone_typed_as: str) -> str:
    """Column name, Spark type name and non-NULL count of every column of ``source``."""
    return f"""(
  SELECT t.column_name,
         CASE t.column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
              WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN '{zone_typed_as}'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(t.column_type) END AS type,
         n.non_null
  FROM (UNPIVOT (SELECT typeof(COLUMNS(*)) FROM (SELECT * FROM {source} LIMIT 1))
        ON COLUMNS(*) INTO NAME column_name VALUE column_type) t
  JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {source})
        ON COLUMNS(*) INTO NAME column_name VALUE non_null) n USING (column_name)
)"""


def _drift(layer: str, yellow: str, green: str, zone_typed_as: str) -> str:
    return f"""
SELECT '{layer}' AS layer, coalesce(y.column_name, g.column_name) AS column_name,
       y.column_name IS NOT NULL AS in_yellow, g.column_name IS NOT NULL AS in_green,
       y.type AS yellow_type, g.type AS green_type, y.non_null AS yellow_non_null, g.non_null AS green_non_null,
       CASE WHEN g.column_name IS NULL THEN 'yellow' WHEN y.column_name IS NULL THEN 'green' END AS only_in
FROM {_inventory(yellow, zone_typed_as)} y FULL OUTER JOIN {_inventory(green, zone_typed_as)} g
  ON y.column_name = g.column_name
"""


SCHEMA_DRIFT_REPORT_SQL = (
    CLEAN_TRIPS_CTE
    + _drift("raw", "yellow_trips", "green_trips", "timestamp_ntz")
    + "UNION ALL"
    + _drift("conformed", "yellow_silver", "green_silver", "timestamp")
)

SILVER_LAYER_COUNTS_SQL = CLEAN_TRIPS_CTE + """
SELECT 'silver_yellow' AS dataset, count(*) AS rows FROM yellow_silver
UNION ALL SELECT 'silver_green', count(*) FROM green_silver
UNION ALL SELECT 'silver_zones', count(*) FROM zones
"""

GOLD_LAYER_COUNTS_SQL = CLEAN_TRIPS_CTE + """
SELECT 'gold_trips' AS dataset, count(*) AS rows FROM trips
UNION ALL SELECT 'gold_revenue_fact', count(*) FROM revenue_fact
UNION ALL SELECT 'gold_zone_dim', count(*) FROM zones
UNION ALL SELECT 'gold_demand_fact', count(*) FROM demand_fact
UNION ALL SELECT 'published_revenue', count(*) FROM revenue_fact
UNION ALL SELECT 'published_demand', count(*) FROM demand_fact
"""

MART_REFRESH_COUNTS_SQL = CLEAN_TRIPS_CTE + """
SELECT 'bronze_yellow' AS dataset, count(*) AS rows FROM yellow_trips
UNION ALL SELECT 'bronze_green', count(*) FROM green_trips
UNION ALL SELECT 'bronze_zones', count(*) FROM taxi_zones
UNION ALL SELECT 'silver_yellow', count(*) FROM yellow_silver
UNION ALL SELECT 'silver_green', count(*) FROM green_silver
UNION ALL SELECT 'silver_zones', count(*) FROM zones
UNION ALL SELECT 'gold_trips', count(*) FROM trips
UNION ALL SELECT 'gold_revenue_fact', count(*) FROM revenue_fact
UNION ALL SELECT 'gold_zone_dim', count(*) FROM zones
UNION ALL SELECT 'gold_demand_fact', count(*) FROM demand_fact
UNION ALL SELECT 'published_revenue', count(*) FROM revenue_fact
UNION ALL SELECT 'published_demand', count(*) FROM demand_fact
"""

# Forecast for the week from 2025-03-25: the mean of the same hour over the four weeks before.
HOURLY_DEMAND_FORECAST_SQL = CLEAN_TRIPS_CTE + """
, h AS (
  SELECT z.borough AS pu_borough, date_trunc('hour', t.pickup_ts) AS hour_start
  FROM trips t LEFT JOIN zones z ON t.pu_location_id = z.location_id
), counts AS (
  SELECT pu_borough, hour_start, count(*) AS n FROM h GROUP BY 1, 2
), boroughs AS (
  SELECT DISTINCT pu_borough FROM h WHERE hour_start < TIMESTAMP '2025-03-25 00:00:00'
), hours AS (
  SELECT unnest(range(TIMESTAMP '2025-03-25 00:00:00', TIMESTAMP '2025-04-01 00:00:00', INTERVAL 1 HOUR)) AS hour_start
), grid AS (
  SELECT b.pu_borough, s.hour_start FROM boroughs b CROSS JOIN hours s
)
SELECT g.pu_borough, timezone('UTC', g.hour_start) AS hour_start,
       coalesce((SELECT c.n FROM counts c WHERE c.pu_borough IS NOT DISTINCT FROM g.pu_borough
                 AND c.hour_start = g.hour_start), 0) AS actual,
       coalesce((SELECT c.n FROM counts c WHERE c.pu_borough IS NOT DISTINCT FROM g.pu_borough
                 AND c.hour_start = g.hour_start - INTERVAL 7 DAY), 0) AS baseline,
       coalesce((SELECT sum(c.n) FROM counts c WHERE c.pu_borough IS NOT DISTINCT FROM g.pu_borough
                 AND c.hour_start IN (g.hour_start - INTERVAL 7 DAY, g.hour_start - INTERVAL 14 DAY,
                                      g.hour_start - INTERVAL 21 DAY, g.hour_start - INTERVAL 28 DAY)), 0) / 4.0
         AS forecast
FROM grid g
"""

# Components of the undirected zone network (min_trips = 1) by transitive reachability.
ZONE_FLOW_COMPONENTS_SQL = CLEAN_TRIPS_CTE + """
, nodes AS (
  SELECT pu_location_id AS id FROM trips WHERE pu_location_id IS NOT NULL
  UNION SELECT do_location_id FROM trips WHERE do_location_id IS NOT NULL
), links AS (
  SELECT pu_location_id AS a, do_location_id AS b FROM trips
  WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND pu_location_id <> do_location_id
  UNION SELECT do_location_id, pu_location_id FROM trips
  WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND pu_location_id <> do_location_id
), reach AS (
  WITH RECURSIVE r(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT r.id, l.b FROM r JOIN links l ON r.other = l.a
  )
  SELECT id, min(other) AS component_id FROM r GROUP BY id
)
SELECT CAST(id AS INTEGER) AS location_id, CAST(component_id AS INTEGER) AS component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM reach
"""
