-- Revenue change of each market split into audience, price and programme mix.
with g as (
    select f.market_key, t.year, lower(coalesce(trim(m.content_type, ' '), '')) as kind,
           sum(f.box_office_rev)::double as r, sum(f.tickets_sold)::double as t
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    where f.box_office_rev is not null and f.tickets_sold is not null
    group by all
), y as (
    select market_key, year as y, sum(r) as r1, sum(t) as t1 from g group by all
), l as (
    select *, lag(y) over w as y0, lag(r1) over w as r0, lag(t1) over w as t0
    from y window w as (partition by market_key order by y)
), p as (
    select l.market_key, l.y, sum(a.r - a.t * b.r / b.t) as price
    from l join g a on a.market_key = l.market_key and a.year = l.y
    join g b on b.market_key = l.market_key and b.year = l.y0 and b.kind = a.kind
    where a.t > 0 and b.t > 0
    group by all
)
select l.market_key, l.y as year, (r1 - r0)::decimal(38,2) as revenue_change,
       case when t0 > 0 then round((t1 - t0) * r0 / t0 * (1 + 1e-12), 2) end as audience_effect,
       case when t0 > 0 then round(coalesce(price, 0) * (1 + 1e-12), 2) end as price_effect,
       case when t0 > 0 then round((r1 - r0 - (t1 - t0) * r0 / t0 - coalesce(price, 0)) * (1 + 1e-12), 2) end as mix_effect
from l left join p on l.market_key = p.market_key and l.y = p.y
where l.y0 is not null
