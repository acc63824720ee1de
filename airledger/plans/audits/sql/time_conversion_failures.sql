-- uses: raw_text, staged, typed
SELECT count(*) AS staged_rows,
    sum((source.crs_dep_time IS NOT NULL AND sched_dep_time IS NULL)::INT)::BIGINT AS dep_failed,
    sum((source.crs_arr_time IS NOT NULL AND sched_arr_time IS NULL)::INT)::BIGINT AS arr_failed,
    sum((source.wheels_off IS NOT NULL AND wheels_off_time IS NULL)::INT)::BIGINT AS off_failed,
    sum((source.wheels_on IS NOT NULL AND wheels_on_time IS NULL)::INT)::BIGINT AS on_failed
FROM typed
