"""Built-in specifications for the five insurance datasets."""

from riskledger.sources.descriptions import Dataset, FieldRule

# Synthetic names and reserved example domains, used when no lookup lists are provided.
SAMPLE_NAMES = (
    "Alvo",
    "Brenna",
    "Corin",
    "Delka",
    "Emrys",
    "Faro",
    "Gwyla",
    "Hanno",
    "Ilse",
)
SAMPLE_DOMAINS = (
    "post.example",
    "mail.example",
    "inbox.example",
    "letters.test",
    "home.test",
)

_YEARS = "2015-NOW"

_COMPLAINT_SUBJECTS = (
    "Claim decision overdue",
    "Premium raised without notice",
    "Policy document never sent",
    "Payment booked to another policy",
    "No call back from the branch",
    "Cancellation not confirmed",
)


def _format_weighted_choices(**weights: int) -> str:
    return ",".join(choice for choice, weight in weights.items() for _ in range(weight))


# Row counts, ID prefixes, value ranges and status weights for the standard book of business.
CUSTOMERS = Dataset(
    "customers",
    1_000_000,
    (
        FieldRule("customerid", "identity", seq=True),
        FieldRule("uniqueid", "string", prefix="AAD", seq=True),
        FieldRule("fullname", "string", joiner=" ", max_length=15),
        FieldRule("age", "number", value_range="10-60"),
        FieldRule("gender", "string", choices="M,F"),
        FieldRule("emailid", "email"),
        FieldRule("phonenos", "phone"),
        FieldRule("sizeoffamily", "number", value_range="0-8"),
    ),
)
POLICIES = Dataset(
    "policies",
    1_000_000,
    (
        FieldRule("policyid", "identity", prefix="PLY-", seq=True),
        FieldRule("customerid", "identity", parent_ref="customers/1"),
        FieldRule("premium", "number", value_range="2000-5000"),
        FieldRule("avgclaimamount", "number", value_range="250000-500000"),
        FieldRule("tenure", "number", value_range="5-5"),
        FieldRule("startdate", "date", value_range=_YEARS),
    ),
)
CLAIMS = Dataset(
    "claims",
    500_000,
    (
        FieldRule("claimid", "identity", prefix="CLM-", seq=True),
        FieldRule("policyid", "identity", parent_ref="policies/1"),
        FieldRule("transactionref", "string", prefix="TXN-CLM", seq=True),
        FieldRule("datetime", "date", value_range=_YEARS),
        FieldRule("claimtype", "string", choices="THEFT,ACCIDENT"),
        FieldRule("policyfir", "string", choices="Yes,No"),
    ),
)
COMPLAINTS = Dataset(
    "complaints",
    50_000,
    (
        FieldRule("compliantid", "identity", prefix="COM-", seq=True),
        FieldRule("policyid", "identity", parent_ref="policies/2"),
        FieldRule("transactionref", "string", prefix="TXN-COM", seq=True),
        FieldRule("description", "string", choices=",".join(_COMPLAINT_SUBJECTS)),
        FieldRule(
            "status",
            "string",
            choices=_format_weighted_choices(rejected=1, resolved=14),
        ),
        FieldRule("datetime", "date", value_range=_YEARS),
    ),
)
PAYMENTS = Dataset(
    "payments",
    1_000_000,
    (
        FieldRule("paymentid", "identity", prefix="PAY-", seq=True),
        FieldRule("policyid", "identity", parent_ref="policies/3"),
        FieldRule("transactionref", "string", prefix="TXN-PAY", seq=True),
        FieldRule(
            "status",
            "string",
            choices=_format_weighted_choices(notreceived=1, received=10),
        ),
        FieldRule("datetime", "date", value_range=_YEARS),
    ),
)

STANDARD_BOOK = (CUSTOMERS, POLICIES, CLAIMS, COMPLAINTS, PAYMENTS)
