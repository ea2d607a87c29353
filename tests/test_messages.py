"""Intent labels and message parameters on invented chat messages.

Every message text here is made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import at, frame, product

from emporium.operators import messages

SHOPPER = [
    ("help", "help"), ("hey", "greet"), ("track ord-00000004", "order_status"), ("cancel my order", "order_status"),
    ("free shipping?", "shipping_policy"), ("refund to my card", "return_policy"),
    ("is the memory card in stock", "payment_policy"), ("deals on economy", "recommend"),
    ("what is trending", "recommend"), ("recommend promo", "recommend"), ("suggest something", "recommend"),
    ("how much is the red widget?", "stock_and_price"), ("in stock?", "stock_and_price"), ("flash", "fallback"),
    ("", "empty"), ("How long until you deliver", "shipping_policy"),
]


def _messages(spark, channel, texts, customer="C1"):
    rows = [dict(message_id=i, channel=channel, customer_id=customer if channel == "shopper" else None, ts=at(i),
                 text=t) for i, (t, _) in enumerate(texts)]
    return frame(spark, "messages", rows)


def test_shopper_intents(spark):
    got = {r.message_id: r.intent for r in messages.shopper_intents(_messages(spark, "shopper", SHOPPER)).collect()}
    assert [got[i] for i in range(len(SHOPPER))] == [want for _, want in SHOPPER]


def test_slots(spark):
    texts = [("top 50 customers", ""), ("top 0 products", ""), ("find customer nation 7", ""),
             ("look up", ""), ("top 000000000000003 customers", "")]
    admin = _messages(spark, "admin", texts)
    shop = _messages(spark, "shopper", [("how much is the red widget?", ""), ("in stock?", ""),
                                         ("track ORD-ab12 now", ""), ("deals on tools", "")]).withColumn(
        "message_id", F.col("message_id") + 100)
    products = frame(spark, "products", [product("A", name="Red Widget 7", category="Tools"), product("B", category="Garden Tools")])
    customers = frame(spark, "customers", [dict(customer_id="C7", name="Ann O'Nation", city="Port 7")])
    got = {r.message_id: r for r in messages.message_slots(admin.unionByName(shop), products, customers).collect()}
    assert [got[i].top_n for i in range(5)] == [20, 1, 5, 5, 3]
    assert got[2].customer_term == "nation 7" and got[3].customer_term == ""
    assert got[100].product_term == "red widget" and got[101].product_term == ""
    assert got[102].confirmation_no == "ORD-AB12" and got[103].mode == "deals"
    assert got[103].category == "Tools"


def test_questions_find_what_they_name(spark):
    products = frame(spark, "products", [
        product("A", name="Ulri Muffin Tray 12", brand="Ulri", category="Bakeware", rating=3.0),
        product("B", name="Telce Muffin Tray 14", brand="Telce", category="Bakeware", rating=5.0),
        product("C", name="Telce Lamp", brand="Telce", category="Desk Lamps", rating=4.0),
    ])
    customers = frame(spark, "customers", [dict(customer_id=i, name=n, city=c, segment="New", total_orders=1, total_spent=float(s), loyalty_points=0, joined_date=at())
                                           for i, n, c, s in [("C1", "Ann O'Rourke", "Port Avel", 5), ("C2", "Ann Port", "Quayside", 9), ("C3", "Bo", None, 7)]])
    lines, visits = frame(spark, "order_lines", []), frame(spark, "visits", [])
    shop = _messages(spark, "shopper", [("do you have muffin trays?", ""), ("PRICE OF the Ulri muffin\u00a0tray", ""), ("price of sofas", ""), ("lamps in stock?", "")])
    found = {}
    for r in messages.shopper_answers(shop, customers, lines, products).orderBy("rank").collect():
        found.setdefault(r.message_id, []).append(r.item_id or r.status)
    assert found == {0: ["B", "A"], 1: ["A"], 2: ["needs_input"], 3: ["C"]}
    admin = _messages(spark, "admin", [("find ann port", ""), ("look up customer O'Rourke", ""), ("search quayside please", ""), ("find nobody", ""), ("hello", "")])
    found = {r.message_id: (r.item_id, r.status, r.detail) for r in messages.admin_answers(admin, customers, lines, products, visits, replies={"greet": "Good day."}).collect()}
    assert {i: f[0] for i, f in found.items()} == {0: "C2", 1: "C1", 2: "C2", 3: None, 4: None}
    assert found[3][1] == "no_data" and found[4][2] == "Good day."


def test_custom_replies_follow_the_callers_rules(spark, data_dir):
    rules = [("shopper", "a", r"\btrack\b", " It's 'here' "), ("shopper", "b", r"^or.er", "B"), ("admin", "c", "stock$", ""), ("shopper", "d", r"track", "D")]
    made = _messages(spark, "shopper", [(" TRACK it", ""), ("\u00a0Order", ""), ("tracks\n", ""), ("stock", ""), (None, ""), (" \t", "")])
    made = made.unionByName(_messages(spark, "admin", [("in STOCK ", ""), ("track", "")]).withColumn("message_id", F.col("message_id") + 10))
    found = {r.message_id: (r.rule, r.reply) for r in messages.custom_replies(made.unionByName(made), rules, "E", "F").collect()}
    assert found == {0: ("a", " It's 'here' "), 1: ("b", "B"), 2: ("d", "D"), 3: ("fallback", "F"), 4: ("empty", "E"), 5: ("empty", "E"), 10: ("c", ""), 11: ("fallback", "F")}


def test_recommendations_modes_and_fallback(spark):
    products = frame(spark, "products", [
        product("A", category="Tools", rating=4.0, flash_sale=True, discount=30.0),
        product("B", category="Tools", rating=5.0, trending=True),
        product("C", category="Garden", rating=4.5, quantity=0),
        product("D", category="Garden Tools", rating=3.0, flash_sale=True, discount=50.0),
        product("E", category="Lamps", rating=None),
    ])
    customers = frame(spark, "customers", [dict(customer_id="C1", segment="VIP", total_orders=1, total_spent=1.0,
                                                loyalty_points=0, joined_date=at())])
    texts = [("any deals on lamps?", ""), ("what is trending", ""), ("recommend garden stuff", ""),
             ("recommend something for tools", ""), ("please suggest", "")]
    msgs = _messages(spark, "shopper", texts, customer="C1")
    got = {}
    for r in messages.recommendations(msgs, products, customers).collect():
        got.setdefault(r.message_id, []).append((r.rank, r.id, r.mode, r.segment))
    ids = {k: [x[1] for x in sorted(v)] for k, v in got.items()}
    assert ids[0] == ["D", "A"] and got[0][0][2] == "deals" and got[0][0][3] == "VIP"
    assert ids[1] == ["B"]
    assert ids[2] == ["B", "A", "D", "E"]  # names only "Garden", whose one product is sold out: fallback
    assert ids[3] == ["B", "A"]
    assert ids[4] == ["B", "A", "D", "E"]
