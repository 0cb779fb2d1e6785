-- Current version of each company filing: the last-arrived row, with version counts.
with ranked as (
    select *,
           row_number() over (partition by company_key, time_key
                              order by loaded_at desc, annual_revenue desc nulls last,
                                       annual_profit desc nulls last) as pick,
           count(*) over (partition by company_key, time_key) as versions
    from fact_industry_metrics
), distinct_versions as (
    select company_key, time_key, count(*) as distinct_versions
    from (select distinct company_key, time_key, annual_revenue, annual_profit, loaded_at from fact_industry_metrics)
    group by all
)
select r.company_key, r.time_key, r.annual_revenue, r.annual_profit, r.loaded_at,
       r.versions::bigint as versions, d.distinct_versions::bigint as distinct_versions
from ranked r join distinct_versions d using (company_key, time_key)
where pick = 1
