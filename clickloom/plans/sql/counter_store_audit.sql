WITH kinds(dimension, listing) AS (
    VALUES ('user', 'events_per_user'), ('page', 'top_pages'), ('device', 'device_counts')
), listed AS (
    SELECT dimension, counter_field AS entity, amount AS listed_total
    FROM stored_counters JOIN kinds ON counter_key = listing
), drilled AS (
    SELECT
        dimension,
        substr(counter_key, strpos(counter_key, ':') + 1) AS entity,
        sum(amount)::BIGINT AS drilldown_total
    FROM stored_counters JOIN kinds ON starts_with(counter_key, dimension || '_events:') GROUP BY ALL
)
SELECT
    dimension,
    entity,
    listed_total,
    drilldown_total,
    coalesce(listed_total, 0) - coalesce(drilldown_total, 0) AS difference
FROM listed FULL JOIN drilled USING (dimension, entity)
WHERE listed_total IS DISTINCT FROM drilldown_total
