-- Ticket share of each content rating per market and year.
with g as (
    select f.market_key, t.year, upper(coalesce(nullif(trim(m.content_rating, ' '), ''), 'UNRATED')) as rating,
           sum(f.tickets_sold) as tickets
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
), s as (select *, sum(tickets) over (partition by market_key, year) as total from g)
select market_key, year, rating, tickets::bigint as tickets,
       case when total = 0 then null else
         sign(tickets)::hugeint * sign(total)::hugeint
         * ((abs(tickets::hugeint) * 20000 + abs(total::hugeint)) // (2 * abs(total::hugeint))) end::double / 100
           as share_pct
from s
