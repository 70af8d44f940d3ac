"""Constants of the issue data model.

The values here must agree with the tracker's data model: the fixed-column
map, byte limits of stored text, the storage time zone and the open end of a
validity interval.
"""

from __future__ import annotations

# Open end of a validity interval: 9999-12-31 00:00:00 wall clock, never NULL.
SENTINEL_TEXT = "9999-12-31 00:00:00"

# Stored times are wall-clock times at this fixed offset (minutes east of UTC).
STORAGE_ZONE = "+09:00"

# Status category keys a status may carry; anything else is "undefined".
STATUS_CATEGORIES = ("new", "indeterminate", "done")
UNDEFINED_CATEGORY = "undefined"

# Byte limits of stored text (UTF-8 bytes).
VAL_STR_BYTES = 1000          # values.val_str, history.val_str
VAL_ID_BYTES = 100            # values.val_id, history.val_id
CHANGE_TEXT_BYTES = 4000      # changes.from_str / to_str
CHANGE_ID_BYTES = 255         # changes.from_id / to_id
NAME_BYTES = 255              # field names, display names, user keys
SHORT_NAME_BYTES = 100        # issue type, status, priority, resolution names
SUMMARY_BYTES = 1024          # issues.summary
SCHEMA_TYPE_BYTES = 50        # fields.schema_type / schema_items
CUSTOM_TYPE_BYTES = 200       # fields.custom_type

# Fields stored as real issue columns.  field id -> (column, label column,
# value kind, is_dimension, is_measure).  Any other field, and any multi-valued
# one, is stored as entity-attribute-value rows.
FIXED_FIELDS = {
    "issuetype": ("issue_type_name", None, "STR", True, False),
    "status": ("status_name", None, "STR", True, False),
    "status_category": ("status_category", None, "STR", True, False),
    "priority": ("priority_name", None, "STR", True, False),
    "resolution": ("resolution_name", None, "STR", True, False),
    "assignee": ("assignee_user_key", "assignee_display_name", "STR", True, False),
    "reporter": ("reporter_user_key", "reporter_display_name", "STR", True, False),
    "parent": ("parent_key", None, "STR", True, False),
    "summary": ("summary", None, "STR", False, False),
    "created": ("created_at", None, "DATE", True, False),
    "updated": ("updated_at", None, "DATE", True, False),
    "resolutiondate": ("resolved_at", None, "DATE", True, False),
    "duedate": ("due_date", None, "DATE", True, False),
    "first_done_at": ("first_done_at", None, "DATE", True, False),
    "timeoriginalestimate": ("original_estimate_sec", None, "NUM", False, True),
    "timeestimate": ("remaining_estimate_sec", None, "NUM", False, True),
    "timespent": ("time_spent_sec", None, "NUM", False, True),
}

# Fields the loader adds to every catalog fetch: id -> (name, schema type).
SYNTHETIC_FIELDS = {
    "status_category": ("Status Category", "string"),
    "first_done_at": ("First Done At", "datetime"),
}

# Time-tracking measures, checked for disuse by the daily profile.
TIME_TRACKING_FIELDS = ("timeoriginalestimate", "timeestimate", "timespent")

# Fixed fields whose current value history always knows, even when NULL:
# field id -> (text column, id column).  People carry the display name as
# text and the user key as id; the other five have no id.
TRACKED_FIXED_FIELDS = {
    "issuetype": ("issue_type_name", None),
    "status": ("status_name", None),
    "priority": ("priority_name", None),
    "resolution": ("resolution_name", None),
    "assignee": ("assignee_display_name", "assignee_user_key"),
    "reporter": ("reporter_display_name", "reporter_user_key"),
    "parent": ("parent_key", None),
}

# Schema types whose object values carry (value, id) and (name, id).
OPTION_TYPES = ("option", "option-with-child")
NAMED_TYPES = ("priority", "status", "resolution", "issuetype", "version", "component")

# Watermark overlap: the next load rereads this many minutes.
WATERMARK_OVERLAP_MINUTES = 5

# Placeholder groups of chart axes.
NULL_GROUP = "__NULL__"
OTHER_GROUP = "__OTHER__"
MAX_CHART_LIMIT = 1000
MAX_ASOF_DAYS = 731
