SELECT year_slicer, unnest(['All', 'Growing', 'Declining', 'Flat', 'New', 'Lost', 'Inactive']) AS trend_slicer
FROM (SELECT unnest(['All', 'Y1', 'Y2']) AS year_slicer)
