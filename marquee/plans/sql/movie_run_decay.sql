-- Weekly revenue of each movie and market since the movie's first day anywhere.
with f as (
    select f.movie_key, f.market_key, t.full_date, f.box_office_rev as rev, f.tickets_sold as tickets
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
), g as (
    select f.movie_key, f.market_key, ((f.full_date - d.first_day) // 7 + 1)::int as week, sum(rev) as revenue,
           sum(tickets) as tickets
    from f join (select movie_key, min(full_date) as first_day from f group by all) d on f.movie_key = d.movie_key
    group by all
), o as (
    select g.*, (g.revenue * 100)::hugeint as r, (p.revenue * 100)::hugeint as p,
           (select (x.revenue * 100)::hugeint from g x
            where x.movie_key = g.movie_key and x.market_key = g.market_key order by x.week limit 1) as o
    from g left join g p on g.movie_key = p.movie_key and g.market_key = p.market_key and p.week = g.week - 1
)
select movie_key, market_key, week, revenue::decimal(38,2) as revenue, tickets::bigint as tickets,
       case when p > 0 then sign(r - p) * ((abs(r - p) * 20000 + p) // (2 * p))::double / 100 end as change_pct,
       case when o > 0 then sign(r) * ((abs(r) * 20000 + o) // (2 * o))::double / 100 end as opening_pct
from o
