-- uses: raw_text, staged
SELECT diverted, div_airport_landings, div_reached_dest, div_actual_elapsed_time, div_arr_delay,
    div_distance, count(*) AS staged_rows
FROM staged
GROUP BY ALL
