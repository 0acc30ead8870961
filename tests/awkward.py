"""A small warehouse dataset in which nearly every row is an edge case.

All names, addresses and malformed payloads are synthetic.
"""

import json
from datetime import date

from tests.samples import (
    ABSENT,
    at,
    document,
    fact,
    make_courier_feed_row,
    page,
    staged,
)

RUN_0 = at("2024-03-01 09:00:00")
RUN_1 = at("2024-03-02 10:00:00.700")
RUN_2 = at("2024-03-04 10:00:00")
RUN_3 = at("2024-03-05 10:00:00")
# This timestamp falls in a DST gap in the test session's time zone.
RUN_4 = at("2024-03-10 02:30:00")
RUN_5 = at("2024-03-20 10:00:00")
RUN_6 = at("2024-03-21 10:00:00")
# Runs 0 and 3 contain only malformed pages.
SUCCESSFUL_RUNS = (RUN_1, RUN_2, RUN_4, RUN_5, RUN_6)

COURIERS = [
    (1, "ann", "Ann"),
    (2, "bob", ' Bob, "B"\n'),
    (5, "cy", ""),
    (7, "dee", "Ди \\ 🛵"),
    (9, "idle", "Ann"),
]

COURIER_FEED = [
    make_courier_feed_row(1, RUN_0, "early", "Listed in a failed run"),
    make_courier_feed_row(2, RUN_1, "ann", "Ann"),
    make_courier_feed_row(3, RUN_1, "bob", "Robert"),
    make_courier_feed_row(4, RUN_1, "bob", "Bobby", vehicle={"kind": "bike"}),
    make_courier_feed_row(4, RUN_1, "bob", "Bobby", vehicle={"kind": "bike"}),
    make_courier_feed_row(5, RUN_1, "new", "Néo"),
    make_courier_feed_row(6, RUN_1, "nameless", None),
    make_courier_feed_row(7, RUN_1, 17, "Id is a number"),
    (8, RUN_1, "null"),
    (9, RUN_1, '{"_id": "cut", "name": "Cu'),
    (10, RUN_1, '{"_id": "tail", "name": "Tail"} x'),
    make_courier_feed_row(11, RUN_2, "ann", "Anna"),
    make_courier_feed_row(12, RUN_2, "late", "Late"),
    make_courier_feed_row(13, RUN_2, "", "Empty id"),
    (14, RUN_3, "[]"),
    make_courier_feed_row(15, RUN_4, "ann", "Ann"),
    make_courier_feed_row(16, RUN_4, "bob", "Bobby"),
    make_courier_feed_row(17, RUN_4, "dee", "Dee"),
    make_courier_feed_row(18, RUN_5, "new", 5),
    make_courier_feed_row(
        19, at("2024-04-01 00:00:00"), "last", "After all deliveries"
    ),
]

DELIVERIES = [
    fact(1),
    fact(2, courier=7, ordered="2024-02-28 12:00:00"),
    fact(3, courier=2, rate=4, order_sum="0.02", tip_sum=0),
    fact(4, courier=2, ordered="2024-02-29 23:50:00", address='"Q"\t\\ 🏠\r\n\u2028'),
    fact(5, courier=5, ordered="2023-12-31 23:59:59.999999", rate=50, address=""),
    fact(6, courier=5, ordered="2024-01-05 12:00:00", rate=-1, minutes=-0.01),
    fact(7, courier=5, ordered="1970-01-01 00:00:00", minutes=0),
    fact(
        8, courier=1, ordered="2024-01-25 12:00:00", order_sum=100_000_000, minutes=1440
    ),
    fact(
        9,
        courier=2,
        ordered="2024-01-10 12:00:00",
        order_sum="99999999.99",
        rate=3,
        minutes=60,
    ),
    fact(10, courier=5, ordered="2024-03-10 01:45:00", rate=0),
    fact(11, courier=5, ordered="2024-03-10 03:45:00"),
    fact(12, courier=5, ordered="2024-03-10 05:45:00.000001", rate=6),
    *(
        fact(number, rate=4 + number % 2, minutes=number * 3)
        for number in range(20, 27)
    ),
]

_STAGED_DOCUMENTS = [
    document(1),
    document(2, "2024-02-20 12:30:00", courier_id="ann"),
    document(3, courier_id="bob", rate=1, sum="10.005"),
    document(30, "2024-02-24 09:59:59.999999"),
    document(31, "2024-02-24 10:00:00"),
    document(32, "2024-03-02 10:00:00"),
    document(33, "2024-03-02 10:00:00.000001"),
    document(34, delivery_ts=ABSENT),
    document(35, "2024-02-01 12:00:00", courier_id="late"),
    document(36, "2024-02-02 12:00:00", courier_id="nobody", sum=-1),
    document(37, "2024-02-03 12:00:00", rate=4.5, tip_sum=None),
    document(38, "2024-02-04 12:00:00", rate=9, courier_id="cy"),
    document(39, "2024-02-05 12:00:00", delivery_id="d4"),
    document(40, "2024-02-06 12:00:00", order_id="o50", sum=40),
    document(41, "2024-02-07 12:00:00", courier_id=7),
    document(42, "2024-02-08 12:00:00", order_id="o43"),
    document(43, "2024-02-08 12:00:00", sum=43),
]

_FULL_PAGE = [document(100 + number, courier_id="bob") for number in range(49)] + [None]

DELIVERY_PAGES = [
    page(1, RUN_0, "<html>Bad gateway</html>"),
    page(2, RUN_1, _FULL_PAGE, fetch=2),
    page(
        3,
        RUN_1,
        [document(148, courier_id="bob", rate=2), 7, "text", [], {}],
        2,
        offset=50,
    ),
    page(4, RUN_1, [document(149)], fetch=2, offset=50),
    page(5, RUN_1, [document(150)], fetch=2, offset=150),
    page(
        6,
        RUN_1,
        [
            document(
                1, delivery_ts="2024-03-01T12:30:00+03:00", sum="1000.00", rate=5.0
            ),
            document(50, sum=50),
            document(51, courier_id="late"),
            document(52, courier_id="new", extra={"sum": [1, True]}, Rate=False),
            document(53, courier_id="ANN"),
            document(54, courier_id="last", sum="n/a"),
            document(55, delivery_id=ABSENT),
            document(56, courier_id=None),
            document(57, courier_id="early", order_ts="2024-02-30 10:00:00"),
            document(58, "2024-01-10 12:00:00", courier_id="dee"),
            document(59, courier_id="nameless", tip_sum=-0.004),
            document(60, order_id=60),
        ],
    ),
    page(7, RUN_2, _FULL_PAGE, fetch=7),
    page(8, RUN_2, '[{"order_id": "o1", "deliv', fetch=7, offset=50),
    page(
        9,
        RUN_2,
        [
            document(1, rate=3, address="Elsewhere"),
            document(51, courier_id="late"),
            document(52, courier_id="new", rate=60),
            document(58, "2024-03-03 12:00:00", courier_id="ann"),
            document(61, "2024-03-04 09:00:00", courier_id=""),
            document(62, "2024-03-04 09:00:00", courier_id="last"),
            *(document(70 + i, delivery_id=f"d{71 + i}") for i in range(6)),
        ],
    ),
    page(10, RUN_3, None),
    page(11, RUN_3, '{"error": "try again"}'),
    page(12, RUN_3, "[] []"),
    page(13, RUN_4, [document(70 + i, "2024-03-10 02:15:00") for i in range(6)]),
    page(14, RUN_4, [document(1), document(80, "2024-03-15 00:00:00")], offset=50),
    page(
        15,
        RUN_5,
        [document(81, "2024-03-19 00:10:00"), document(82, "2024-03-03 12:00:00")],
    ),
    page(16, RUN_6, " [ ] "),
]

RESTAURANTS = [
    (1, "r1", "Twin"),
    (2, "r2", "Twin"),
    (3, "r2", None),
    (8, None, "No object"),
]

_ORDER_TIMES = [
    "2024-02-29 23:59:59.999999",
    "2024-03-01 12:00:00",
    "2024-03-01 12:00:00",
    "2024-03-10 02:30:00",
    "2024-03-11 08:00:00",
    "2024-03-30 16:59:59",
    "2024-03-30 17:00:00",
    "2024-04-01 00:00:00",
]
TIMESTAMPS = [
    *(
        (number, at(ts), at(ts).date())
        for number, ts in enumerate(_ORDER_TIMES, start=1)
    ),
    (9, None, date(2024, 3, 30)),
    (10, None, None),
    (11, at("2024-03-31 12:00:00"), None),
]

ORDERS = [
    (1, "o1", 1, 2, "u1", "CLOSED"),
    (2, "o2", 1, 3, "u1", "CLOSED"),
    (3, "o3", 2, 1, "u2", "CLOSED"),
    (4, "o3", 1, 2, "", "CLOSED"),
    (5, "o4", 3, 1, "u2", "CANCELLED"),
    (6, "o5", 1, 2, "u1", "closed"),
    (7, "o6", 1, 2, "u1", "CLOSED "),
    (8, "o8", 1, 4, "u1", None),
    (9, "o9", 99, 5, "u3", "CLOSED"),
    (10, "o11", None, 4, None, "CLOSED"),
    (11, None, 1, None, "u3", "CLOSED"),
    (12, "o20", 1, 10, "u3", "CLOSED"),
    (13, "o21", 2, 5, "u2", "CLOSED"),
    (14, "o22", 1, 6, "u1", "CLOSED"),
    (15, "o23", 1, 7, "U1", "CLOSED"),
    (16, "o24", 3, 9, "u1", "CLOSED"),
    (17, "o25", 3, 7, "u4", "CLOSED"),
    (18, "o26", 2, 8, "u2", "CLOSED"),
    (19, "o90", 2, 11, "u2", "CLOSED"),
    (20, "o91", 2, 4, "u2", "CLOSED"),
    (21, "o92", 2, 4, "u2", "CANCELLED"),
]

SALE_LINES = [
    (1, 1, 1, 500, 500, 0, 5),
    (1, 1, 1, 500, 500, 0, 5),
    (2, 2, 1, "0.02", "0.02", "12.01", None),
    (2, 3, 1, "0.02", "0.02", 0, 0),
    (2, 4, 1, "0.02", "0.02", 0, 0),
    (2, None, None, None, "-0.04", None, 1),
    (3, 1, 1, 100, 100, 100, 0),
    (13, 2, 1, 10, "-0.02", 0, 0),
    (20, 2, 1, 10, None, None, None),
    (None, 1, 1, 10, 10, 1, 1),
    (404, 1, 1, 10, None, None, None),
    *(
        (order_id, 9, 1, 40, 40, 1, 2)
        for order_id in (4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 15, 16, 18, 19)
    ),
    (21, 9, 1, 40, 40, 1, 2),
]


def _restaurant(name: object, *menu: object) -> str:
    return json.dumps({"name": name, "menu": menu}, ensure_ascii=False)


_SOUP = {"_id": "soup", "name": "Soup", "price": 4.5, "category": "mains"}
_TEA = {"_id": "tea", "name": "Чай", "price": "1.005", "category": None}

RESTAURANT_FEED = [
    (1, RUN_0, "r1", None, at("2030-01-01")),
    (2, RUN_1, "r1", _restaurant("Twin", _SOUP, _TEA), at("2024-01-02")),
    (3, RUN_1, "r2", _restaurant("First", _SOUP), at("2024-01-05")),
    (4, RUN_1, "r2", _restaurant("Second", _TEA, None, {"_id": 3}), at("2024-01-05")),
    (4, RUN_1, "r2", _restaurant("Second", _TEA, None, {"_id": 3}), at("2024-01-05")),
    (
        5,
        RUN_2,
        "r4",
        _restaurant("At the mark", _SOUP, _SOUP | {"price": 5}),
        at("2024-01-05"),
    ),
    (6, RUN_2, None, _restaurant("No id", _SOUP), at("2024-02-01")),
    (7, RUN_3, "r5", _restaurant("No time", _SOUP), None),
    (8, RUN_4, "r1", '{"name": "Cut of', at("2024-03-10 02:10:00.5")),
    (9, RUN_4, "R1", _restaurant(None), at("2024-03-09")),
    (10, RUN_5, "r1", _restaurant("Twin", _SOUP), at("2024-02-01")),
    (
        11,
        RUN_6,
        "r1",
        _restaurant("Twin", _SOUP | {"price": 6}, _TEA),
        at("2024-03-21"),
    ),
    (12, RUN_6, "r2", '{"name": 7, "menu": "none"}', at("2024-03-20")),
]

BONUS_RANK_FEED = [
    (1, 1, "Bronze", None, 1),
    (2, 2, "Silver", "2.50001", 100),
    (3, 3, "Steel", "2.50001", 100),
    (4, 4, "Tin", 1, 100),
    (5, 2, "Silver", -1, 0),
    (6, None, "No id", 1, 0),
    (7, 5, None, 1, 0),
    (8, 6, "Gold", 5, 9999),
    (9, 6, "Gold", 5, "1080.02"),
]

BONUS_USER_FEED = [
    (1, 1, "u2"),
    (2, 1, "u1"),
    (2, 1, "u1"),
    (3, 1, None),
    (4, 2, "u2"),
    (5, 3, "u2"),
    (6, 4, ""),
    (7, 5, "stranger"),
    (8, None, "u3"),
]

ROWS_BY_TABLE = {
    "courier_feed": COURIER_FEED,
    "delivery_pages": DELIVERY_PAGES,
    "restaurant_feed": RESTAURANT_FEED,
    "bonus_rank_feed": BONUS_RANK_FEED,
    "bonus_user_feed": BONUS_USER_FEED,
    "stg_deliveries": [
        staged(3 * number, doc) for number, doc in enumerate(_STAGED_DOCUMENTS, start=1)
    ],
    "dm_couriers": COURIERS,
    "dm_deliveries": DELIVERIES,
    "fct_product_sales": SALE_LINES,
    "dm_orders": ORDERS,
    "dm_restaurants": RESTAURANTS,
    "dm_timestamps": TIMESTAMPS,
}
