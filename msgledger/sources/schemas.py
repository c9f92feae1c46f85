"""Declared schemas of the raw tables.

Every table is read with these column names and types; nothing is inferred from
the files.  Timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_TYPES = {
    "long": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "bool": BooleanType(),
    "ts": TimestampNTZType(),
}


def _struct(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "accounts": _struct(
        "customer_id long, name string, created_date ts"),
    "portal_users": _struct(
        "user_id long, identity_id string, user_name string, name string, "
        "address string, customer_id long, registered_at ts, email_confirmed bool"),
    "messages": _struct(
        "message_id string, sender_address string, date ts, received_at ts, "
        "message_type string, subject string, message_context_id long, "
        "message_instruction_id long, esign_message_context_id long, "
        "message_setting_id long"),
    "message_usages": _struct(
        "message_id string, created_date ts, units_sent int, is_rejected bool"),
    "destinations": _struct(
        "destination_id long, message_id string, recipient_address string, "
        "status string, destination_context_id long, esign_destination_context_id long, "
        "smtp_log_id long, smtp_history_id long, attachment_header_id long"),
    "plan_catalog": _struct(
        "plan_id long, name string, range string, renewal_type string, "
        "included_units int, is_active bool, create_date ts"),
    "lookups": _struct(
        "lookup_id long, lookup_category_id long, category_code int, category string, "
        "value string, description string, is_active bool, create_date ts"),
    "customer_plans": _struct(
        "customer_plan_id long, customer_id long, plan_id long, status_lookup_id long, "
        "is_active bool, allowed_renewals int, notes string, start_date ts, "
        "termination_date ts, create_date ts, created_by string, modified_date ts, "
        "modified_by string"),
    "plan_instances": _struct(
        "customer_plan_instance_id long, customer_plan_id long, is_active bool, "
        "create_date ts, created_by string, modified_date ts, modified_by string"),
    "plan_usage": _struct(
        "plan_usage_id long, customer_plan_instance_id long, user_id long, "
        "start_date ts, end_date ts, renew_date ts, year int, month int, "
        "is_current bool, is_in_use bool, is_deleted bool, renewal_count int, "
        "units_sent int, change_notes string, create_date ts, modified_date ts"),
    "report_subscriptions": _struct(
        "subscription_id long, customer_id long, report_name string, date_param string, "
        "param string, param_type string, recipients string, is_active bool, "
        "created_date ts"),
}

RAW_TABLES = tuple(SCHEMAS)

# Settings of the service itself, beside the raw tables of its business.
SCHEMAS |= {
    "configuration_parameters": _struct(
        "application string, version string, name string, value string, created_date ts"),
    "asp_net_roles": _struct(
        "role_id string, name string, normalized_name string"),
}
