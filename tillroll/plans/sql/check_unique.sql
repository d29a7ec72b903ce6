-- Review ids landed more than once.
select review_id, count(*) as occurrences from reviews where review_id is not null group by review_id having count(*) > 1
