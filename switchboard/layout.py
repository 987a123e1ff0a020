"""The switch record layout: 162 positional fields, their types and defaults.

A record is one line of ``;``-separated fields with no quoting.  Only the
fields on the keep-list are typed; everything else passes untouched, so a bad
value in an unused field never rejects a line.
"""

from __future__ import annotations

from dataclasses import dataclass

# Field type codes used in the layout table below.
STRING, INT, LONG, TIMESTAMP, DOUBLE, FLOAT = "string", "int", "bigint", "timestamp", "double", "float"

# The wire layout, in field order (position 0 first), as (name, type) pairs.
# The spellings are the switch vendor's, including placeholder names that run
# one ahead of their position from col16 on.
CDR_FIELDS: tuple[tuple[str, str], ...] = (
    ("col1", STRING), ("Cdr_seq", LONG), ("File_seq", LONG), ("Gc_id", STRING),
    ("Update_t", TIMESTAMP), ("Event_order", STRING), ("Call_status", STRING),
    ("R_Call_Type", INT), ("CPN", STRING), ("CN", STRING),
    ("DN", STRING), ("Addr_Nature", STRING), ("I_OLI", STRING), ("I_lrn", STRING),
    ("col16", STRING), ("I_carrier_si", INT), ("I_cce_id", INT), ("I_tg_protocol", STRING),
    ("I_tg_type", INT), ("I_tg_id", INT),
    ("I_iam_t", TIMESTAMP), ("I_gateway", INT), ("I_card", INT), ("I_span", INT),
    ("I_channel", INT), ("I_d_channel", INT), ("I_call_ref", INT), ("I_cc_t", TIMESTAMP),
    ("I_acm_t", TIMESTAMP), ("I_anm_t", TIMESTAMP),
    ("R_tn", STRING), ("R_lrn", STRING), ("R_carrier_ic", STRING), ("I_rel_t", TIMESTAMP),
    ("I_rlc_t", TIMESTAMP), ("I_rel_cause", INT), ("E_cce_id", INT), ("E_protocol", INT),
    ("E_tg_type", INT), ("E_tg_id", INT),
    ("E_setup_t", TIMESTAMP), ("E_gateway", INT), ("E_card", INT), ("E_span", INT),
    ("E_channel", INT), ("E_d_channel", STRING), ("E_call_ref", STRING), ("E_cc_t", TIMESTAMP),
    ("E_acm_t", TIMESTAMP), ("E_anm_t", TIMESTAMP),
    ("E_rel_t", TIMESTAMP), ("E_rlc_t", TIMESTAMP), ("E_rel_cause", INT), ("col55", STRING),
    ("col56", STRING), ("I_gateway_name", STRING), ("E_gateway_name", STRING),
    ("I_tg_name", STRING), ("E_tg_name", STRING), ("I_gw_ip", STRING),
    ("E_gw_ip", STRING), ("col63", STRING), ("I_card_port", INT), ("I_card_path", INT),
    ("E_card_port", INT), ("E_card_path", INT), ("I_tg_number", INT), ("E_tg_number", INT),
    ("I_orig_dn", STRING), ("I_orig_dn_addr_nature", INT),
    ("col72", STRING), ("I_jip", STRING), ("E_jip", STRING), ("I_bearer", INT),
    ("E_bearer", INT), ("I_tns_carrier_c", INT), ("I_presentation_n", INT),
    ("I_int_rel_cause", STRING), ("E_int_rel_cause", STRING), ("E_dn", STRING),
    ("E_dn_noa", INT), ("E_conn_n", DOUBLE), ("E_conn_n_noa", INT), ("Cpn_pi", INT),
    ("I_IRI", INT), ("E_ORI", INT), ("I_ext_call_id", STRING), ("E_ext_call_id", STRING),
    ("I_charge", STRING), ("E_charge", STRING),
    ("I_partialcli", STRING), ("I_nationalfci", STRING), ("I_last_div_line_id", STRING),
    ("col95", STRING), ("col96", STRING), ("col97", STRING), ("I_packet_sent", INT),
    ("I_packet_reveived", INT), ("I_packet_lost", INT), ("I_packet_transferred", INT),
    ("I_byte_sent", INT), ("I_byte_received", INT), ("I_byte_lost", INT), ("I_jitter", INT),
    ("I_latency", INT), ("E_packet_sent", INT), ("E_packet_received", INT),
    ("E_packet_lost", INT), ("E_packet_transferred", INT), ("E_byte_sent", INT),
    ("E_byte_received", INT), ("E_byte_lost", INT), ("E_jitter", INT), ("E_latency", INT),
    ("I_CIC", INT), ("E_CIC", INT), ("I_codec", INT), ("E_codec", INT),
    ("I_local_gw_id", INT), ("E_local_gw_id", INT),
    ("I_cas_cc_t", TIMESTAMP), ("E_cas_cc_t", STRING), ("I_zzcode", STRING),
    ("E_zzcode", STRING), ("I_country_adr_type", STRING), ("E_country_adr_type", STRING),
    ("col128", STRING), ("I_part", INT), ("E_part", INT), ("I_service", STRING),
    ("E_service", STRING), ("Early_events", STRING), ("I_cause_loc", INT),
    ("E_cause_loc", INT), ("col136", STRING), ("E_called_party_cat", INT),
    ("call_duration_cust", FLOAT), ("I_rel_direction", INT), ("E_rel_direction", INT),
    ("col141", STRING),
    ("col142", STRING), ("col143", STRING), ("col144", STRING), ("col145", STRING),
    ("col146", STRING), ("col147", STRING), ("col148", STRING), ("col149", STRING),
    ("col150", STRING), ("col151", STRING),
    ("col152", STRING), ("col153", STRING), ("col154", STRING), ("col155", STRING),
    ("col156", STRING), ("col157", STRING), ("col158", STRING), ("col159", STRING),
    ("col160", STRING), ("col161", STRING),
    ("col162", STRING), ("col163", STRING),
)

# Values an empty field takes, per the layout; other empty strings stay "",
# and other empty numbers and times become NULL.
FIELD_DEFAULTS: dict[str, object] = {
    "CPN": "0",
    "DN": "0",
    "I_tg_id": 0,
    "E_tg_id": 0,
    "I_rel_cause": 0,
    "E_rel_cause": 0,
    "call_duration_cust": 0.0,
}

# Fields the enrichment job reads, plus the two sequence numbers that give
# every record a stable order for surrogate ids.
KEEP_FIELDS: tuple[str, ...] = (
    "Cdr_seq", "File_seq",
    "Call_status", "CPN", "CN", "DN", "Addr_Nature", "I_tg_id", "I_iam_t", "I_acm_t",
    "R_lrn", "I_rel_t", "I_rel_cause", "E_tg_id", "E_setup_t", "E_acm_t", "E_rel_t",
    "E_rel_cause", "I_jip", "Early_events", "call_duration_cust",
)

DELIMITER = ";"


@dataclass(frozen=True)
class Field:
    name: str
    position: int
    type: str
    default: object = None

    @property
    def column(self) -> str:
        """Column name in DataFrames: the field name in lower case."""
        return self.name.lower()


@dataclass(frozen=True)
class Layout:
    """A positional record layout and the subset of fields to type."""

    fields: tuple[tuple[str, str], ...] = CDR_FIELDS
    keep: tuple[str, ...] = KEEP_FIELDS
    defaults: tuple[tuple[str, object], ...] = tuple(FIELD_DEFAULTS.items())
    delimiter: str = DELIMITER

    def kept(self) -> list[Field]:
        """Kept fields in layout order (not keep-list order)."""
        positions = {name: i for i, (name, _) in enumerate(self.fields)}
        missing = [k for k in self.keep if k not in positions]
        if missing:
            raise ValueError(f"keep-list names fields not in the layout: {missing}")
        defaults = dict(self.defaults)
        wanted = set(self.keep)
        return [
            Field(name, i, typ, defaults.get(name))
            for i, (name, typ) in enumerate(self.fields)
            if name in wanted
        ]

    def min_fields(self) -> int:
        """A line needs at least this many fields to hold every kept field."""
        return max(f.position for f in self.kept()) + 1


DEFAULT_LAYOUT = Layout()
