"""Channel spellings gathered under what they fold to, worked out by hand."""

from decimal import Decimal

from bloomstar.operators.kpis import channel_mapping


def test_spellings_share_the_sales_of_their_canonical_channel(spark):
    rows = [("web", "1.00"), ("Web", "2.00"), (" w eb", "4.00"), ("market place", "8.00"), (None, "16.00"), ("", "32.00"), ("web", "64.00")]
    fact = spark.createDataFrame([(c, Decimal(x)) for c, x in rows], "channel string, total_sales decimal(29,2)")
    found = {r.channel: (r.canonical_channel, int(r.channel_sales), int(r.canonical_sales)) for r in channel_mapping(fact).collect()}
    assert found == {"web": ("web", 65, 71), "Web": ("web", 2, 71), " w eb": ("web", 4, 71), "market place": ("marketplace", 8, 8), None: (None, 16, 16), "": ("", 32, 32)}
