-- Mean seat use per theater and year and how often readings are missing, above 100 or zero.
select o.theater_key, t.year, count(*)::bigint as rows,
       ((sign(sum(o.capacity_pct)) * ((abs((sum(o.capacity_pct) * 100)::hugeint) * 2 + count(o.capacity_pct))
           // nullif(2 * count(o.capacity_pct), 0)))::decimal(38,0) / 100)::decimal(7,2) as mean_capacity_pct,
       count(*) filter (where o.capacity_pct is null)::bigint as missing_rows,
       count(*) filter (where o.capacity_pct > 100)::bigint as over_rows,
       count(*) filter (where o.capacity_pct = 0)::bigint as zero_rows
from fact_theater_operations o
join dim_theater th on o.theater_key = th.theater_key
join dim_time t on o.time_key = t.time_key
group by all
