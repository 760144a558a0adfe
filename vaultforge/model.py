"""The social-network vault: staging tables, hubs, links and satellites.

Staging tables are users, groups, dialogs (messages) and group_log (group
membership and activity events).  Three hubs, four links and seven
satellites model them; the marts in ``vaultforge.plans.marts`` answer
questions such as how many of a group's joiners went on to write in it.
"""

from __future__ import annotations

from vaultforge.operators.vault import HubSpec, LinkRef, LinkSpec, SatSpec
from vaultforge.sources.landing import FieldSpec, FileSpec

USERS, GROUPS, DIALOGS, GROUP_LOG = "chat_users", "chat_groups", "dialogs", "group_log"
MEMBERS, MEMBERS_INC, LANDING = "members", "members_inc", "landing_files"
#: Messages and events made through the admin client, delivered apart.
ADMIN_DIALOGS, ADMIN_GROUP_LOG = "admin_dialogs", "admin_group_log"

STAGING_TABLES = (USERS, GROUPS, DIALOGS, GROUP_LOG, MEMBERS, MEMBERS_INC)

H_USERS = HubSpec("h_users", "hk_user_id", "user_id", USERS, "id", "registration_dt", "registration_dt")
H_GROUPS = HubSpec("h_groups", "hk_group_id", "group_id", GROUPS, "id", "registration_dt", "registration_dt")
H_DIALOGS = HubSpec("h_dialogs", "hk_message_id", "message_id", DIALOGS, "message_id", "message_ts", "message_ts")
# Variant of the message hub that treats message 0 as a placeholder, not a key.
H_DIALOGS_VALID = HubSpec(
    "h_dialogs", "hk_message_id", "message_id", DIALOGS, "message_id", "message_ts", "message_ts", invalid=(0,)
)

HUBS = (H_USERS, H_GROUPS, H_DIALOGS)

L_USER_MESSAGE = LinkSpec(
    "l_user_message", "hk_l_user_message", DIALOGS,
    (LinkRef(H_USERS, "message_from"), LinkRef(H_DIALOGS, "message_id")),
)
L_GROUPS_DIALOGS = LinkSpec(
    "l_groups_dialogs", "hk_l_groups_dialogs", DIALOGS,
    (LinkRef(H_DIALOGS, "message_id"), LinkRef(H_GROUPS, "message_group")),
)
L_ADMINS = LinkSpec(
    "l_admins", "hk_l_admin_id", GROUPS,
    (LinkRef(H_GROUPS, "id"), LinkRef(H_USERS, "admin_id")),
)
L_USER_GROUP_ACTIVITY = LinkSpec(
    "l_user_group_activity", "hk_l_user_group_activity", GROUP_LOG,
    (LinkRef(H_USERS, "user_id"), LinkRef(H_GROUPS, "group_id")),
)

LINKS = (L_USER_MESSAGE, L_GROUPS_DIALOGS, L_ADMINS, L_USER_GROUP_ACTIVITY)

S_GROUP_NAME = SatSpec("s_group_name", H_GROUPS, GROUPS, ("group_name",))
S_GROUP_PRIVATE_STATUS = SatSpec("s_group_private_status", H_GROUPS, GROUPS, ("is_private",))
S_DIALOG_INFO = SatSpec("s_dialog_info", H_DIALOGS, DIALOGS, ("message", "message_from", "message_to"))
S_USER_SOCDEM = SatSpec("s_user_socdem", H_USERS, USERS, ("country", "age"))
S_USER_CHATINFO = SatSpec("s_user_chatinfo", H_USERS, USERS, ("chat_name",))

HUB_SATELLITES = (S_GROUP_NAME, S_GROUP_PRIVATE_STATUS, S_DIALOG_INFO, S_USER_SOCDEM, S_USER_CHATINFO)

# Vault tables in build order: hubs, then links, then satellites.
VAULT_TABLES = (
    "h_users", "h_groups", "h_dialogs",
    "l_user_message", "l_groups_dialogs", "l_admins", "l_user_group_activity",
    "s_admins", "s_group_name", "s_group_private_status", "s_dialog_info",
    "s_user_socdem", "s_user_chatinfo", "s_auth_history",
)


# Delivered file formats, one per staging table.  Widths are UTF-8 bytes.

USERS_FILE = FileSpec("users", USERS, (
    FieldSpec("id", "int", required=True),
    FieldSpec("chat_name", max_bytes=200),
    FieldSpec("registration_dt", "ts"),
    FieldSpec("country", max_bytes=200),
    FieldSpec("age", "int", non_negative=True),
))
GROUPS_FILE = FileSpec("groups", GROUPS, (
    FieldSpec("id", "int", required=True),
    FieldSpec("admin_id", "int"),
    FieldSpec("group_name", max_bytes=100),
    FieldSpec("registration_dt", "ts"),
    FieldSpec("is_private", "bool"),
))
DIALOGS_FILE = FileSpec("dialogs", DIALOGS, (
    FieldSpec("message_id", "int", required=True),
    FieldSpec("message_ts", "ts"),
    FieldSpec("message_from", "int"),
    FieldSpec("message_to", "int"),
    FieldSpec("message", max_bytes=1000),
    FieldSpec("message_group", "int"),
))
GROUP_LOG_FILE = FileSpec("group_log", GROUP_LOG, (
    FieldSpec("group_id", "int"),
    FieldSpec("user_id", "int"),
    FieldSpec("user_id_from", "int"),
    FieldSpec("event", max_bytes=20),
    FieldSpec("event_datetime", "ts"),
))
MEMBERS_FILE = FileSpec("members", MEMBERS, (
    FieldSpec("id", "int", required=True),
    FieldSpec("age", "int"),
    FieldSpec("gender", max_bytes=8, overflow="reject"),
    FieldSpec("email", max_bytes=256, overflow="reject"),
), sep=";", header=False)

FILE_SPECS = {s.target: s for s in (USERS_FILE, GROUPS_FILE, DIALOGS_FILE, GROUP_LOG_FILE, MEMBERS_FILE)}
STAGING_TARGETS = ("users", "groups", "dialogs", "group_log")

SQL_TYPES = {"int": "long", "ts": "timestamp_ntz", "bool": "boolean", "text": "string"}


def vault_columns() -> dict[str, str]:
    """The declared columns of every vault table, in build order."""
    keys = {h.table: f"{h.hk} long, {h.bk} long, {h.ts} timestamp_ntz" for h in HUBS}
    keys |= {l.table: ", ".join(f"{hk} long" for hk in (l.hk, *(r.hub.hk for r in l.refs))) for l in LINKS}
    keys["s_admins"] = "hk_admin_id long, is_admin boolean, admin_from timestamp_ntz"
    kinds = {spec.table: {f.name: SQL_TYPES[f.kind] for f in spec.fields} for spec in FILE_SPECS.values()}
    for sat in HUB_SATELLITES:
        keys[sat.table] = ", ".join([f"{sat.hub.hk} long", *(f"{a} {kinds[sat.source][a]}" for a in sat.attrs)])
    keys["s_auth_history"] = f"{L_USER_GROUP_ACTIVITY.hk} long, user_id_from long, event string, event_dt timestamp_ntz"
    return {name: f"{keys[name]}, load_dt timestamp_ntz, load_src string, load_date date" for name in VAULT_TABLES}
