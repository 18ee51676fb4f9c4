"""PII column classification and the MAC address masking policy."""

from typing import NamedTuple

SENSITIVITIES = ("low", "medium", "high")

# Tables containing MAC addresses, groups exempt from masking, and the replacement for the masked octets.
MAC_TABLES = ("registered_users_bz", "gym_logins_bz", "users", "gym_logs")
UNMASKED_GROUPS = ("data_engineers", "admins")
MASK_SUFFIX = ":XX:XX:XX"


class Tag(NamedTuple):
    """PII classification of a column."""

    sensitivity: str
    data_class: str


# PII tags by table and column.
PERSONAL_DATA: dict[str, dict[str, Tag]] = {
    **{
        table: {"mac_address": Tag("high", "device_identifier")} for table in MAC_TABLES
    },
    "user_profile": {
        "dob": Tag("high", "date_of_birth"),
        "sex": Tag("medium", "demographic"),
        "gender": Tag("medium", "demographic"),
        "first_name": Tag("medium", "personal_name"),
        "last_name": Tag("medium", "personal_name"),
        "street_address": Tag("high", "home_address"),
        "city": Tag("low", "location"),
        "state": Tag("low", "location"),
        "zip": Tag("low", "location"),
    },
}
