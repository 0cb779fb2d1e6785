-- Seats offered and sold and revenue per seat of each city and year.
with f as (
    select array_to_string(list_transform(regexp_extract_all(lower(trim(th.location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           t.year, o.theater_key, s.daily_seats, (o.capacity_pct * 100)::hugeint * s.daily_seats as sold, o.revenue_est
    from fact_theater_operations o
    join dim_theater th on o.theater_key = th.theater_key
    join dim_theater_seating s on o.theater_key = s.theater_key
    join dim_time t on o.time_key = t.time_key
    where o.capacity_pct is not null and o.revenue_est is not null and s.daily_seats > 0 and th.location_city is not null
), g as (
    select city, year, count(distinct theater_key) as theaters, sum(daily_seats)::hugeint as offered,
           sum(sold)::hugeint as sold, (sum(revenue_est) * 100)::hugeint as cents
    from f group by all
)
select city, year, theaters::bigint as theaters, offered::bigint as seats_offered,
       ((sold + 50) // 100)::decimal(38,0) / 100 as seats_sold,
       ((sold * 2 + offered) // (2 * offered))::double / 100 as seat_use_pct,
       sign(cents) * ((abs(cents) * 2 + offered) // (2 * offered))::double / 100 as revenue_per_seat
from g
