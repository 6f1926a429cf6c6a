-- uses: sliced_contacts
SELECT year_slicer, trend_slicer, unnest(range(1, 4)) AS stage_no,
       unnest(['all', 'received a campaign', 'redeemed a coupon']) AS stage,
       unnest([everyone, reached, redeemers]) AS households
FROM sliced_contacts
