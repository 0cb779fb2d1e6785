-- Theater-year operations table: revenue, attendance and mean capacity per name, cleaned city and year.
select th.theater_name,
       array_to_string(list_transform(
           regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda p: upper(p[1]) || p[2:]), '') as city,
       t.year,
       sum(o.revenue_est)::decimal(38,2) as annual_theater_revenue,
       sum(o.attendance)::bigint as annual_attendance,
       (sign(sum(o.capacity_pct)) * ((abs((sum(o.capacity_pct) * 100)::hugeint) * 2 + count(o.capacity_pct))
           // (2 * nullif(count(o.capacity_pct), 0))))::double / 100 as avg_capacity_pct
from fact_theater_operations o
join dim_theater th on o.theater_key = th.theater_key
join dim_time t on o.time_key = t.time_key
group by all
