from cartwheel.schemas import OMS_ORDERS
from cartwheel.sources.jdbc import custom_schema, jdbc_options


def test_range_options_cover_the_key_range():
    opts = jdbc_options("jdbc:mysql://db/shop", "orders", "order_id", 10, 99, 8, OMS_ORDERS, {"user": "u"})
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "order_id", "10", "100", "8")
    assert opts["user"] == "u"
    assert custom_schema(OMS_ORDERS).startswith("order_id BIGINT, customer_id BIGINT, order_date STRING")
