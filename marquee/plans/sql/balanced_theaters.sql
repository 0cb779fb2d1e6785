-- Theater-years at or above the mean in revenue and attendance, valid records only, top 20 per year.
with ty as (
    select th.theater_name,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           t.year,
           sum(o.revenue_est) as revenue, sum(o.attendance) as attendance,
           (sign(sum(o.capacity_pct)) * ((abs((sum(o.capacity_pct) * 100)::hugeint) * 2 + count(o.capacity_pct))
               // (2 * nullif(count(o.capacity_pct), 0))))::double / 100 as capacity
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_time t on o.time_key = t.time_key
    group by all
), bench as (
    select sum(revenue) as rs, count(revenue) as rn, sum(attendance)::hugeint as a_s, count(attendance) as an from ty
), kept as (
    (select theater_name, city, year from ty, bench where revenue * rn >= rs
     intersect
     select theater_name, city, year from ty, bench where attendance::hugeint * an >= a_s)
    except
    select theater_name, city, year from ty
    where revenue is null or attendance is null or capacity is null or revenue <= 0 or attendance <= 0
), ranked as (
    select ty.*, rank() over (partition by ty.year order by ty.revenue desc, ty.attendance desc) as r
    from ty join kept using (theater_name, city, year)
)
select theater_name, city, year,
       '$' || format('{:,}', round(revenue)::hugeint) as annual_theater_revenue,
       format('{:,}', attendance::hugeint) as annual_attendance,
       capacity as avg_capacity_pct,
       r::int as balanced_performance_rank
from ranked
where r <= 20
