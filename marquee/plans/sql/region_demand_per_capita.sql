-- Revenue and tickets per inhabitant of each region and year.
with m as (
    select p.market_key, p.population,
           array_to_string(list_transform(regexp_extract_all(lower(coalesce(nullif(trim(p.region_name, ' '), ''), 'Unknown')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as region
    from dim_market_profile p join dim_market k on p.market_key = k.market_key
    where p.population > 0
), r as (
    select region, count(*) as markets, sum(population)::hugeint as population from m group by region
), g as (
    select m.region, t.year, sum(f.box_office_rev) as revenue, sum(f.tickets_sold)::hugeint as tickets
    from fact_movie_performance f
    join m on f.market_key = m.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
)
select g.region, g.year, r.markets::bigint as markets, r.population::bigint as population,
       g.revenue::decimal(38,2) as revenue, g.tickets::bigint as tickets,
       sign(revenue) * ((abs((revenue * 100)::hugeint) * 200 + population) // (2 * population))::double / 10000
         as revenue_per_capita,
       sign(tickets) * ((abs(tickets) * 20000000 + population) // (2 * population))::double / 10000 as tickets_per_1000
from g join r on g.region = r.region
