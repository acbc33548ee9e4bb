"""Declared schemas and keys of the catalog, user and log tables.

Ids are strings (lower-case UUIDs for the catalog, opaque 32-character strings
for users). Catalog and log timestamps are instants (``timestamp``); the user
tables store timestamps without zone (``timestamp_ntz``) that mean UTC.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

AUDIT = "created_at timestamp, updated_at timestamp"
AUDIT_NTZ = "created_at timestamp_ntz, updated_at timestamp_ntz"

DDL = {
    "artists": (
        "id string, slug string, name string, bio string, image_url string, web_url string, "
        "facebook_url string, instagram_url string, twitter_url string, youtube_url string, "
        "soundcloud_url string, spotify_url string, is_published boolean, raw_content string, "
        + AUDIT
    ),
    "venues": (
        "id string, slug string, name string, description string, latitude string, "
        "longitude string, image_url string, logo_url string, is_published boolean, "
        "raw_content string, " + AUDIT
    ),
    "schedules": (
        "id string, slug string, title string, description string, schedule_type string, "
        "venue_id string, starts_at timestamp, ends_at timestamp, is_published boolean, "
        "raw_content string, " + AUDIT
    ),
    "schedule_artists": "schedule_id string, artist_id string",
    "artist_translations": (
        "id string, artist_id string, locale string, name string, bio string, " + AUDIT
    ),
    "venue_translations": (
        "id string, venue_id string, locale string, name string, description string, " + AUDIT
    ),
    "schedule_translations": (
        "id string, schedule_id string, locale string, title string, description string, "
        + AUDIT
    ),
    "app_users": (
        "id string, name string, email string, email_verified boolean, phone_number string, "
        "phone_number_verified boolean, image string, " + AUDIT_NTZ
    ),
    "user_sessions": (
        "id string, expires_at timestamp_ntz, token string, ip_address string, "
        "user_agent string, user_id string, " + AUDIT_NTZ
    ),
    "user_schedules": "user_id string, schedule_id string, created_at timestamp",
    "accounts": (
        "id string, account_id string, provider_id string, user_id string, access_token string, "
        "refresh_token string, id_token string, access_token_expires_at timestamp_ntz, "
        "refresh_token_expires_at timestamp_ntz, scope string, password string, " + AUDIT_NTZ
    ),
    "taxonomy": (
        "id string, kind string, slug string, name string, parent_id string, position int, "
        "is_published boolean, raw_content string, " + AUDIT
    ),
    "catalog_links": (
        "owner_id string, other_id string, kind string, relation_type string, point_order int, "
        "latitude double, longitude double"
    ),
    "feed_items": (
        "id bigint, published_at timestamp, type string, title string, body string, link string, "
        "link_label string, image_url string, video_url string, visibility string, is_sticky boolean, "
        "raw_content string, " + AUDIT + ", translations array<struct<id: string, locale: string, "
        "title: string, body: string, link_label: string, created_at: timestamp, updated_at: timestamp>>"
    ),
    "commands": (
        "command_id bigint, ts timestamp, session_token string, session_email string, "
        "session_email_verified boolean, action string, path_param string, body string"
    ),
    "request_log": (
        "request_id bigint, ts timestamp, method string, url string, lang string, "
        "x_lang string, accept_language string, edge_ip string, forwarded_for string, "
        "origin string, user_agent string, session_token string"
    ),
}


def schema(table: str) -> StructType:
    """The declared ``StructType`` of ``table``."""
    return StructType.fromDDL(DDL[table])


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class LinkKey:
    """What one end of a kind of ``catalog_links`` row refers to; deleting that row deletes the link."""

    kind: str
    column: str
    parent: str


LINK_KEYS: tuple[LinkKey, ...] = (
    LinkKey("artist_genre", "owner_id", "artists"),
    LinkKey("artist_genre", "other_id", "taxonomy"),
    LinkKey("artist_category", "owner_id", "artists"),
    LinkKey("artist_category", "other_id", "taxonomy"),
    LinkKey("schedule_category", "owner_id", "schedules"),
    LinkKey("schedule_category", "other_id", "taxonomy"),
    LinkKey("venue_artist", "owner_id", "venues"),
    LinkKey("venue_artist", "other_id", "artists"),
    LinkKey("venue_child", "owner_id", "venues"),
    LinkKey("venue_child", "other_id", "venues"),
    LinkKey("venue_point", "owner_id", "venues"),
)

# References that a deleted parent clears instead of taking the row with it.
CLEARED_ON_DELETE: tuple[ForeignKey, ...] = (ForeignKey("taxonomy", "parent_id", "taxonomy"),)


@dataclass(frozen=True)
class TableSpec:
    """Keys and required columns of a table, as declared by the catalog DDL."""

    name: str
    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    blank_parts: tuple[str, ...] = ()  # primary key columns that may be null; as text they are empty


SCHEDULE_TYPES = ("normal", "operating_hours", "special")

_ENTITY_REQUIRED = ("id", "slug", "is_published", "created_at", "updated_at")

TABLES: dict[str, TableSpec] = {
    "artists": TableSpec(
        "artists", ("id",), (("id",), ("slug",)), _ENTITY_REQUIRED[:2] + ("name",) + _ENTITY_REQUIRED[2:]
    ),
    "artist_translations": TableSpec(
        "artist_translations",
        ("id",),
        (("id",), ("artist_id", "locale")),
        ("id", "artist_id", "locale", "created_at", "updated_at"),
    ),
    "venues": TableSpec(
        "venues", ("id",), (("id",), ("slug",)), _ENTITY_REQUIRED[:2] + ("name",) + _ENTITY_REQUIRED[2:]
    ),
    "venue_translations": TableSpec(
        "venue_translations",
        ("id",),
        (("id",), ("venue_id", "locale")),
        ("id", "venue_id", "locale", "created_at", "updated_at"),
    ),
    "schedules": TableSpec(
        "schedules",
        ("id",),
        (("id",), ("slug",)),
        ("id", "slug", "title", "schedule_type", "venue_id", "starts_at", "is_published",
         "created_at", "updated_at"),
        {"schedule_type": SCHEDULE_TYPES},
    ),
    "schedule_artists": TableSpec(
        "schedule_artists",
        ("schedule_id", "artist_id"),
        (("schedule_id", "artist_id"),),
        ("schedule_id", "artist_id"),
    ),
    "schedule_translations": TableSpec(
        "schedule_translations",
        ("id",),
        (("id",), ("schedule_id", "locale")),
        ("id", "schedule_id", "locale", "created_at", "updated_at"),
    ),
    "app_users": TableSpec(
        "app_users",
        ("id",),
        (("id",), ("email",), ("phone_number",)),
        ("id", "name", "email", "email_verified", "phone_number_verified", "created_at",
         "updated_at"),
    ),
    "user_sessions": TableSpec(
        "user_sessions",
        ("id",),
        (("id",), ("token",)),
        ("id", "expires_at", "token", "user_id", "created_at", "updated_at"),
    ),
    "user_schedules": TableSpec(
        "user_schedules",
        ("user_id", "schedule_id"),
        (("user_id", "schedule_id"),),
        ("user_id", "schedule_id", "created_at"),
    ),
    "taxonomy": TableSpec(
        "taxonomy", ("id",), (("id",),), ("id", "kind", "slug", "name", "is_published", "created_at", "updated_at")
    ),
    "catalog_links": TableSpec(
        "catalog_links",
        ("kind", "owner_id", "other_id", "relation_type"),
        (),
        ("kind", "owner_id", "other_id"),
        blank_parts=("relation_type",),
    ),
}

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("schedules", "venue_id", "venues"),
    ForeignKey("schedule_artists", "schedule_id", "schedules"),
    ForeignKey("schedule_artists", "artist_id", "artists"),
    ForeignKey("artist_translations", "artist_id", "artists"),
    ForeignKey("venue_translations", "venue_id", "venues"),
    ForeignKey("schedule_translations", "schedule_id", "schedules"),
    ForeignKey("user_schedules", "user_id", "app_users"),
    ForeignKey("user_schedules", "schedule_id", "schedules"),
    ForeignKey("user_sessions", "user_id", "app_users"),
)

CATALOG_TABLES = (
    "artists",
    "artist_translations",
    "venues",
    "venue_translations",
    "schedules",
    "schedule_artists",
    "schedule_translations",
)
USER_TABLES = ("app_users", "user_sessions", "user_schedules")
