"""Text expressions: promotion benefit text and masking of personal data.

Everything is a built-in Column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Benefit text templates by promotion type code: campaigns are 3101-3103, coupons 3201-3203.
# Decimals print with two places and condition_num as a plain integer.
ACTIVITY_BENEFIT_TEMPLATES = {
    "3101": "满{condition_amount}元减{benefit_amount}元",
    "3102": "满{condition_num}件打{benefit_discount} 折",
    "3103": "打{benefit_discount}折",
}
COUPON_BENEFIT_TEMPLATES = {
    "3201": "满{condition_amount}元减{benefit_amount}元",
    "3202": "满{condition_num}件打{benefit_discount} 折",
    "3203": "减{benefit_amount}元",
}

# Mobile prefixes accepted by the first-load (strict) phone mask: 130-139, 140, 141, 144-149,
# 150-153, 155-159, 162, 165-167, 170-178, 180-189, 190-193 and 195-199, then eight digits.
STRICT_PHONE_PATTERN = r"^(13[0-9]|14[014-9]|15[0-35-9]|16[25-7]|17[0-8]|18[0-9]|19[0-35-9])[0-9]{8}\z"
# Strict email: letters, digits, '_' or '-', then '@', a label of the same and one or more '.label'.
STRICT_EMAIL_PATTERN = r"^[A-Za-z0-9_-]+@[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)+\z"
# Daily-load (partial) phone mask: 11 digits starting with 1 and then 3-9.
PARTIAL_PHONE_PATTERN = r"^1[3-9][0-9]{9}\z"
# Daily-load email: dots and plus signs allowed before '@'; a label, a dot and the rest after it.
# Patterns end in \z (end of text): '$' would also accept a trailing line break.
PARTIAL_EMAIL_PATTERN = r"^[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+\z"


def benefit_rule(
    type_code: Column,
    condition_amount: Column,
    condition_num: Column,
    benefit_amount: Column,
    benefit_discount: Column,
    templates: dict[str, str],
) -> Column:
    """Render a promotion's benefit as text; NULL for an unknown code or a NULL operand it uses."""
    operands = {
        "condition_amount": condition_amount.cast("decimal(16,2)").cast("string"),
        "condition_num": condition_num.cast("bigint").cast("string"),
        "benefit_amount": benefit_amount.cast("decimal(16,2)").cast("string"),
        "benefit_discount": benefit_discount.cast("decimal(16,2)").cast("string"),
    }
    rule = F
    for code, template in templates.items():
        # Split "text{field}text" into alternating literal text and field names.
        pieces = re.split(r"\{(\w+)\}", template)
        parts = [operands[p] if i % 2 else F.lit(p) for i, p in enumerate(pieces) if p or i % 2]
        rule = rule.when(type_code == code, F.concat(*parts))
    return rule.otherwise(F.lit(None).cast("string"))


def mask_name(name: Column) -> Column:
    """First character followed by '*'; NULL stays NULL."""
    return F.concat(F.substring(name, 1, 1), F.lit("*"))


def mask_phone_strict(phone: Column) -> Column:
    """A listed-carrier mobile number becomes its first three characters and '*'; else NULL."""
    return F.when(phone.rlike(STRICT_PHONE_PATTERN), F.concat(F.substring(phone, 1, 3), F.lit("*")))


def mask_email_strict(email: Column) -> Column:
    """A plain address becomes '*@' and its domain; anything else NULL."""
    return F.when(
        email.rlike(STRICT_EMAIL_PATTERN), F.concat(F.lit("*@"), F.substring_index(email, "@", -1))
    )


def mask_phone_partial(phone: Column) -> Column:
    """An 11-digit mobile number keeps its first three and last four digits; else NULL."""
    return F.when(
        phone.rlike(PARTIAL_PHONE_PATTERN),
        F.concat(F.substring(phone, 1, 3), F.lit("****"), F.substring(phone, 8, 4)),
    )


def mask_email_partial(email: Column) -> Column:
    """An address (dots and plus tags allowed) becomes '***@' and its domain; else NULL."""
    return F.when(
        email.rlike(PARTIAL_EMAIL_PATTERN), F.concat(F.lit("***@"), F.substring_index(email, "@", -1))
    )


def mask_personal_data(name: Column, phone: Column, email: Column, style: str = "strict") -> list[Column]:
    """Masked ``name``, ``phone_num`` and ``email`` columns in the ``strict`` or ``partial`` style."""
    if style == "strict":
        masked = [mask_name(name), mask_phone_strict(phone), mask_email_strict(email)]
    elif style == "partial":
        masked = [mask_name(name), mask_phone_partial(phone), mask_email_partial(email)]
    else:
        raise ValueError(f"unknown masking style: {style!r}")
    return [masked[0].alias("name"), masked[1].alias("phone_num"), masked[2].alias("email")]
