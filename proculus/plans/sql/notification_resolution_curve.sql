-- Share of maintenance notifications still open after so many days per priority, those still open counted while watched.
WITH once AS (
    SELECT DISTINCT ON (MaintenanceNotification) MaintPriority, MaintPriorityDesc,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(NotificationCreationDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS created,
           DATE '1970-01-01' + CAST(floor(TRY_CAST(regexp_extract(trim(NotificationCompletionDate), '^/Date\((-?\d+)(?:[+-]\d{4})?\)/$', 1) AS BIGINT) / 86400000) AS INTEGER) AS completed
    FROM maintenance_extracts
    WHERE Entity = 'maintenance_notifications' AND IsDeleted IS DISTINCT FROM TRUE AND trim(MaintenanceNotification) <> ''
), watched AS (
    SELECT CASE trim(MaintPriority) WHEN '1' THEN 'VERY HIGH' WHEN '2' THEN 'HIGH' WHEN '3' THEN 'MEDIUM' WHEN '4' THEN 'LOW'
           ELSE coalesce(CASE WHEN trim(MaintPriorityDesc) <> '' THEN upper(MaintPriorityDesc) END, 'UNCLASSIFIED') END AS priority_level,
           coalesce(completed <= DATE '2025-06-30', FALSE) AS ended,
           CASE WHEN completed <= DATE '2025-06-30' THEN greatest(completed - created, 0) ELSE DATE '2025-06-30' - created END AS day
    FROM once WHERE created <= DATE '2025-06-30'
), days AS (
    SELECT d.priority_level, CAST(d.day AS INTEGER) AS day, count(*) AS at_risk, count(*) FILTER (WHERE w.ended AND w.day = d.day) AS resolved_count
    FROM (SELECT DISTINCT priority_level, day FROM watched WHERE ended) AS d
    JOIN watched AS w ON w.priority_level = d.priority_level AND w.day >= d.day
    GROUP BY ALL
)
SELECT *, product(1 - resolved_count / at_risk) OVER (PARTITION BY priority_level ORDER BY day) AS share_open FROM days
