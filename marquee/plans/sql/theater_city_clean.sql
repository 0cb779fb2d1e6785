-- One cleaned city spelling per theater, whether it has one, and whether it moved.
with c as (
    select theater_key, location_city, current_location_name,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(current_location_name, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as current_city
    from dim_theater
)
select theater_key, city, location_city is not null as has_city,
       case when location_city is not null and current_location_name is not null then city <> current_city end as moved
from c
