"""Small hand-traced logs.  The visitors, users and products are made up for the tests."""

F1 = """
{"anonymousId":"a1","receivedAt":"2020-01-01T00:00:02.000Z","event":"product_viewed","properties":{"section":"UserRecoPDP","product_id":"p2","product_type":"bag"}}
{"anonymousId":"a1","receivedAt":"2020-01-01T00:00:01.000Z","event":"product_viewed","properties":{"section":"UserRecoPDP","product_id":"p1","product_type":"shoe"}}
{"anonymousId":"a1","receivedAt":"2020-01-01T00:00:03.000Z","event":"product_added_to_cart","properties":{"section":"UserRecoPDP","product_id":"p2","product_type":"bag"}}
{"anonymousId":"a1","receivedAt":"2020-01-01T00:00:04.000Z","event":"product_added_to_cart","properties":{"section":"UserRecoPDP","product_id":"p3","product_type":"hat"}}
{"anonymousId":"a1","receivedAt":"2020-01-01T00:00:05.000Z","event":"product_viewed","properties":{"section":"UserRecoPDP","product_id":"p1","product_type":"shoe"}}
{"anonymousId":"a1","receivedAt":"2020-01-01T00:00:06.000Z","event":"page_opened","properties":{}}
{"anonymousId":"a1","receivedAt":"2020-01-01T00:00:07.000Z","event":"product_viewed","properties":{"section":"UserRecoPDP","product_id":"p2","product_type":"bag"}}
{"anonymousId":"a2","receivedAt":"2020-01-01T00:00:01.000Z","event":"product_viewed","properties":{"section":"Search","product_id":"p1","product_type":"shoe"}}
{"anonymousId":"a2","receivedAt":"2020-01-01T00:00:02.000Z","event":"product_viewed","properties":{"section":"Search","product_id":"p2","product_type":"bag"}}
{"anonymousId":"a2","receivedAt":"2020-01-01T00:00:03.000Z","properties":{"section":"UserRecoPDP"}}
{"anonymousId":"a2","receivedAt":"2020-01-01T00:00:04.000Z","event":"product_viewed","properties":{"section":"UserRecoPDP","product_id":"p1","product_type":"shoe"}}
{"anonymousId":"a2","receivedAt":"2020-01-01T00:00:05.000Z","event":"product_viewed","properties":{"section":"UserRecoPDP","product_id":"p2","product_type":"bag"}}
{"anonymousId":"a2","receivedAt":"2020-01-01T00:00:06.000Z","event":"product_viewed","properties":{"section":"UserRecoPDP","product_id":"p2","product_type":"bag"}}
{"anonymousId":"a3","receivedAt":"2020-01-01T00:00:01.000Z","event":"product_viewed","properties":{"product_id":"p3","product_type":"hat"}}
{"anonymousId":"a3","receivedAt":"2020-01-01T00:00:02.000Z","event":"product_added_to_cart","properties":{"section":"UserRecoPDP","product_id":"p3","product_type":"hat"}}
"""

F1_SECTION_PATHS = {
    "[p1, shoe] -> [p2, bag] -> [p2, bag, Cart] : 1",
    "[p3, hat, Cart] : 2",
    "[p1, shoe] -> [p2, bag] : 2",
    "[p1, shoe] -> [p2, bag] -> [p2, bag] : 1",
}

F1_VIEW_ANCHORED_MERGED = [
    "['p1', 'shoe'] -> ['p2', 'bag'] -> ['p2', 'bag', 'in cart'] : 2",
    "['p1', 'shoe'] : 1",
    "['p2', 'bag'] : 1",
    "['p1', 'shoe'] -> ['p2', 'bag'] : 1",
    "['p3', 'hat'] -> ['p3', 'hat', 'in cart'] : 1",
]

F1_VIEW_ANCHORED_EXACT = {
    "['p1', 'shoe'] -> ['p2', 'bag'] -> ['p2', 'bag', 'in cart'] : 1",
    "['p1', 'shoe'] -> ['p2', 'bag'] -> ['p2', 'bag'] : 1",
    "['p1', 'shoe'] : 1",
    "['p2', 'bag'] : 1",
    "['p1', 'shoe'] -> ['p2', 'bag'] : 1",
    "['p3', 'hat'] -> ['p3', 'hat', 'in cart'] : 1",
}

F2 = """
{"receivedAt":"2020-01-01T00:00:01.000Z","event":"product_viewed","properties":{"section":"S","product_id":"p1","product_type":"shoe"}}
{"anonymousId":null,"receivedAt":"2020-01-01T00:00:02.000Z","event":"product_viewed","properties":{"section":"S","product_id":"p2"}}
{"anonymousId":"a4","receivedAt":"2020-01-01T00:00:01.000Z","event":"product_viewed","properties":{"section":"","product_id":"p9","product_type":"hat"}}
{"anonymousId":"a4","receivedAt":"2020-01-01T00:00:01.000Z","event":"product_added_to_cart","properties":{"section":"S","product_id":"p8","product_type":"hat"}}
{"anonymousId":"a5","receivedAt":"2020-01-01T00:00:01.000Z","event":"product_viewed","properties":{"section":"S"}}
{"anonymousId":"a5","receivedAt":"2020-01-01T00:00:02.000Z","event":"product_ordered","properties":{"section":"S","product_id":"p1"}}
{"anonymousId":"a5","receivedAt":"2020-01-01T00:00:03.000Z","event":"product_viewed","properties":{"section":"S","product_id":"p1","product_type":"shoe"}}
{"anonymousId":"a5","receivedAt":"2021-01-01T00:00:03.000Z","event":"product_viewed","properties":{"section":"S","product_id":"p1","product_type":"shoe"}}
"""

F2_SECTION_PATHS = {
    "[p1, shoe] -> [p2, None] : 1",
    "[p9, hat] -> [p8, hat, Cart] : 1",
    "[None, None] : 1",
    "[p1, shoe] -> [p1, shoe] : 1",
}

F3 = """
{"userId":"u1","event":"plp_scrolled","properties":{"product_id":["p1","p2","p1"]}}
{"userId":"u1","event":"product_viewed","properties":{"product_id":"p1"}}
{"userId":"u1","event":"product_added_to_cart","properties":{"product_id":"p1"}}
{"userId":"u1","event":"product_ordered","properties":{"product_id":"p1"}}
{"userId":"u1","event":"product_viewed","properties":{"product_id":"p1"}}
{"userId":"u2","event":"product_viewed","properties":{"product_id":""}}
{"userId":"u2","event":"plp_scrolled","properties":{"product_id":[]}}
{"userId":"u2","event":"plp_scrolled","properties":{"product_id":["","p3"]}}
{"event":"product_viewed","properties":{"product_id":"p1"}}
{"userId":"u2","event":"page_opened","properties":{"product_id":"p1"}}
{"userId":"","event":"product_ordered","properties":{"product_id":"p2"}}
{"userId":"u2","event":"plp_scrolled","properties":{"product_id":"p4"}}
{"userId":"u2","event":"product_viewed","properties":{"product_id":["p5"]}}
"""

F3_ENGAGEMENT = {
    "UserProductCount(u1,p1,ImpressionCount: 2 ProductViewCount: 2 ATCCount: 1 ProductOrderCount: 1)",
    "UserProductCount(u1,p2,ImpressionCount: 1 ProductViewCount: 0 ATCCount: 0 ProductOrderCount: 0)",
    "UserProductCount(u2,,ImpressionCount: 1 ProductViewCount: 0 ATCCount: 0 ProductOrderCount: 0)",
    "UserProductCount(u2,p3,ImpressionCount: 1 ProductViewCount: 0 ATCCount: 0 ProductOrderCount: 0)",
    "UserProductCount(,p2,ImpressionCount: 0 ProductViewCount: 0 ATCCount: 0 ProductOrderCount: 1)",
}

# Deliberately broken and odd lines, made up for the tests.
ODD_LINES = [
    ('{"event":', "rejected"),
    ('{"a":1}{"b":2}', "rejected"),
    ('{"a":1} trailing', "rejected"),
    ('{"a":1}] x [{"b":1}', "rejected"),
    ('{"a":1},{"b":2}', "rejected"),
    ("NaN", "rejected"),
    ("[1, 2]", "rejected"),
    ('"text"', "rejected"),
    ("<html><head><title>502 Bad Gateway</title></head></html>", "rejected"),
    ("", "blank"),
    ("   ", "blank"),
    ("\t \t", "blank"),
    (' \t{"event":"product_viewed"}\t ', "accepted"),
    ('{"a":[{"q":1}]}', "accepted"),
    ('{"properties":"x","event":"e"}', "accepted"),
]
