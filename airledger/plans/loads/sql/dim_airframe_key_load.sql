-- uses: raw_text, staged
SELECT *, false AS inserted FROM dim_airframe
UNION ALL BY NAME
SELECT DISTINCT tail_number, true AS inserted
FROM staged ANTI JOIN dim_airframe USING (tail_number)
WHERE tail_number <> 'UNKNOW'
