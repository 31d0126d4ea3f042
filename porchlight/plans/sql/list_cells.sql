-- The cells that hold lists of listings, with their sources and separators.
SELECT * FROM (VALUES
    ('likeInventorys', 'like', ';'), ('likeMarketingInventorys', 'marketing_like', ';'),
    ('visitItemInventorys', 'visit', ','), ('linkInventorys', 'link', ',')
) sources(qualifier, source, mark)
