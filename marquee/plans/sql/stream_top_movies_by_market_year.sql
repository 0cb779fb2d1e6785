-- Five top-grossing movies per market and year over the whole movie performance fact.
with g as (
    select t.year, f.market_key, f.movie_key, sum(f.box_office_rev) as revenue
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
), r as (
    select *, dense_rank() over (partition by year, market_key order by revenue desc) as revenue_rank
    from g where revenue > 0
)
select year, market_key, movie_key, revenue::decimal(38,2) as revenue, revenue_rank::int as revenue_rank
from r where revenue_rank <= 5
