-- Parcels and transit times per carrier and week.
WITH shipments AS (
    SELECT * FROM order_status_events
    WHERE status = 'shipped'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time NULLS LAST, status_event_id) = 1
), parcels AS (
    SELECT carrier, date_trunc('week', event_time)::DATE AS ship_week, date_diff('microsecond', event_time, (
        SELECT min(d.event_time) FROM order_status_events d
        WHERE d.order_id = s.order_id AND d.status = 'delivered' AND d.event_time >= s.event_time
    )) / 1e6 / 3600 AS transit
    FROM shipments s
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
), ranked AS (
    SELECT *, count(transit) OVER (PARTITION BY carrier, ship_week ORDER BY transit) AS at_or_below,
        count(transit) OVER (PARTITION BY carrier, ship_week) AS arrived
    FROM parcels
)
SELECT carrier, ship_week, count(*) AS shipments, count(transit) AS delivered, count(*) FILTER (transit >= 144) AS late,
    min(transit) FILTER (2 * at_or_below >= arrived) AS median_hours,
    min(transit) FILTER (10 * at_or_below >= 9 * arrived) AS p90_hours
FROM ranked
GROUP BY ALL
