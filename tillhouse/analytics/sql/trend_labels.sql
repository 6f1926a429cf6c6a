SELECT unnest(['Growing', 'Declining', 'Flat', 'New', 'Lost', 'Inactive']) AS hh_trend
