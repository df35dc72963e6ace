"""A tiny shop, written as CSV exports, whose every analysis result is known by hand.

All rows are made up for the tests. They cover: two spellings of a missing tag and an unknown
source; an order placed the month after its session began; months with no sessions and a month
whose sessions never convert; a channel with no orders; two orders in one session and one
product twice in an order; tied first page views and a session without page views; skipped
funnel steps and a near-miss URL; an item refunded twice, once in a month without orders; a
refund id that is not an item id; an unknown and an unsold product; shares exactly on a
rounding boundary.
"""

from __future__ import annotations

import os

SESSIONS = """website_session_id,created_at,user_id,is_repeat_session,utm_source,utm_campaign,utm_content,device_type,http_referer
1,2021-01-05 10:00:00,11,0,gsearch,generic,ad_1,desktop,https://www.gsearch.com
2,2021-01-31 23:55:00,12,0,NULL,NULL,NULL,mobile,
3,2021-02-10 09:00:00,11,1,bsearch,brand,ad_2,desktop,https://www.bsearch.com
4,2021-02-11 12:00:00,13,0,socialbook,trial,ad_3,mobile,"https://socialbook.com/a,b"
5,2021-04-02 08:00:00,14,0,gsearch,generic,ad_1,desktop,https://www.gsearch.com
6,2021-06-15 14:00:00,15,0,newsletter,,,mobile,
7,2021-07-01 00:00:00,12,1,,,,desktop,
8,2021-07-20 18:00:00,16,0,gsearch,brand,ad_1,mobile,https://www.gsearch.com
"""

PAGEVIEWS = """website_pageview_id,created_at,website_session_id,pageview_url
1,2021-01-05 10:00:00,1,/home
2,2021-01-05 10:01:00,1,/products
3,2021-01-05 10:02:00,1,/cart
4,2021-01-05 10:03:00,1,/shipping
5,2021-01-05 10:04:00,1,/billing
6,2021-01-05 10:10:00,1,/thank-you-for-your-order
7,2021-01-31 23:55:00,2,/promo
8,2021-01-31 23:56:00,2,/products
9,2021-01-31 23:58:00,2,/cart
10,2021-02-01 00:01:00,2,/checkout
11,2021-02-01 00:05:00,2,/thank-you-for-your-order
13,2021-02-10 09:00:00,3,/products
12,2021-02-10 09:00:00,3,/home
14,2021-02-11 12:00:00,4,/promo
15,2021-04-02 08:00:00,5,/home
16,2021-04-02 08:02:00,5,/products
17,2021-04-02 08:05:00,5,/billing-new
18,2021-04-02 08:10:00,5,/thank-you-for-your-order
19,2021-06-15 14:00:00,6,/products
20,2021-06-15 14:05:00,6,/thank-you-for-your-order
21,2021-07-01 00:00:00,7,/home
22,2021-07-01 00:05:00,7,/cart
23,2021-07-01 00:10:00,7,/shipping
24,2021-07-01 00:20:00,7,/thank-you-for-your-order
"""

ORDERS = """order_id,created_at,website_session_id,user_id,primary_product_id,items_purchased,price_usd,cogs_usd
101,2021-01-05 10:10:00,1,11,1,2,80.00,29.00
102,2021-02-01 00:05:00,2,12,1,1,50.00,20.00
103,2021-04-02 08:10:00,5,14,1,1,50.00,20.00
104,2021-04-02 08:30:00,5,14,2,2,60.00,18.00
105,2021-06-15 14:05:00,6,15,9,1,20.00,15.00
106,2021-07-01 00:20:00,7,12,1,1,50.00,20.00
"""

ITEMS = """order_item_id,created_at,order_id,product_id,is_primary_item,price_usd,cogs_usd
1,2021-01-05 10:10:00,101,1,1,50.00,20.00
2,2021-01-05 10:10:00,101,2,0,30.00,9.00
3,2021-02-01 00:05:00,102,1,1,50.00,20.00
4,2021-04-02 08:10:00,103,1,1,50.00,20.00
5,2021-04-02 08:30:00,104,2,1,30.00,9.00
6,2021-04-02 08:30:00,104,2,0,30.00,9.00
7,2021-06-15 14:05:00,105,9,1,20.00,15.00
8,2021-07-01 00:20:00,106,1,1,50.00,20.00
"""

REFUNDS = """order_item_refund_id,created_at,order_item_id,order_id,refund_amount_usd
1,2021-02-10 11:00:00,3,102,20.00
2,2021-03-05 11:00:00,3,102,10.00
90,2021-04-20 11:00:00,5,104,30.00
"""

PRODUCTS = """product_id,created_at,product_name
1,2020-12-01 00:00:00,Alpha
2,2020-12-01 00:00:00,Beta
3,2021-01-01 00:00:00,Gamma
"""

CSV_EXPORTS = {
    "website_sessions": SESSIONS,
    "website_pageviews": PAGEVIEWS,
    "store_orders": ORDERS,
    "order_items": ITEMS,
    "order_item_refunds": REFUNDS,
    "products": PRODUCTS,
}


def write_exports(folder: str, exports: dict[str, str] = CSV_EXPORTS) -> str:
    """Write each export as `<folder>/<table>.csv/part-0.csv` and return the folder."""
    for name, text in exports.items():
        os.makedirs(os.path.join(folder, f"{name}.csv"), exist_ok=True)
        with open(os.path.join(folder, f"{name}.csv", "part-0.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder
