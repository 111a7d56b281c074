"""Column expressions that turn an order's fingerprint buckets into ticket fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel by bucket 0..2; any other bucket is a phone ticket.
CHANNELS_BY_BUCKET = ("email", "chat", "web_form")
DEFAULT_CHANNEL = "phone"

# Issue by bucket 0..8; any other bucket is 'other'.
ISSUES_BY_BUCKET = (
    "delivery_delay", "damaged_package", "wrong_size", "poor_quality", "missing_item",
    "refund_request", "payment_issue", "tracking_issue", "customer_service",
)
DEFAULT_ISSUE = "other"

ISSUE_SALT = ""
CHANNEL_SALT = "-channel"
DAYS_SALT = "-days"
SAMPLE_SALT = "-ticket-sample"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_bucket(idx, labels: tuple[str, ...], default: str) -> Column:
    """labels[idx] when idx is in range, else the default label."""
    return F.coalesce(F.get(F.array(*[F.lit(x) for x in labels]), _col(idx).cast("int")),
                      F.lit(default))


def ticket_channel(idx) -> Column:
    return decode_bucket(idx, CHANNELS_BY_BUCKET, DEFAULT_CHANNEL)


def ticket_issue(idx) -> Column:
    return decode_bucket(idx, ISSUES_BY_BUCKET, DEFAULT_ISSUE)


def ticket_timestamp(delivered, shipped, created, delay_days) -> Column:
    """First non-null of the three times plus 24 * (1 + delay) whole hours."""
    hours = (F.lit(24) * (F.lit(1) + _col(delay_days))).cast("int")
    return F.coalesce(_col(delivered), _col(shipped), _col(created)) + F.make_dt_interval(
        F.lit(0), hours)


def format_ticket_id(n) -> Column:
    """'TCK-' and n zero-padded to at least six digits; longer numbers are kept whole."""
    return F.format_string("TCK-%06d", _col(n).cast("long"))


#: What a customer writes about each issue; the last text serves every other issue.
COMPLAINTS = {
    "delivery_delay": "Day after day I check the porch, and there is still no {category}. How much more delay for order {order}?",
    "damaged_package": "Crushed corners, torn tape, wet cardboard: order {order} turned up damaged. I kept photos of the {category}.",
    "wrong_size": "Neither shoulders nor waist sit right in this {category}. Which size did you pack for order {order}?",
    "poor_quality": "Two washes, and the {category} comes apart at the seams. Is that the quality of everything in order {order}?",
    "missing_item": "I counted three times: the {category} on the packing slip of order {order} is missing.",
    "refund_request": "Please put the money for order {order} back on my card. A refund settles this for me.",
    "payment_issue": "My bank lists order {order} twice. Why was I charged two times for one {category}?",
    "tracking_issue": "For a week the tracking page of order {order} has only said that a label exists. Where is my {category}?",
    "customer_service": "Three chats, three agents, three answers about order {order}. Who in customer service decides?",
    "other": "The {category} from order {order} smells of perfume, and your form has no box for that.",
}


def ticket_text(issue, order_id, category) -> Column:
    """A complaint about the issue that names the order; a NULL category reads as 'product'."""
    text = F.lit(COMPLAINTS[DEFAULT_ISSUE])
    for name, words in COMPLAINTS.items():
        text = F.when(_col(issue) == name, F.lit(words)).otherwise(text)
    text = F.replace(text, F.lit("{order}"), _col(order_id).cast("string"))
    return F.replace(text, F.lit("{category}"), F.coalesce(_col(category), F.lit("product")))
