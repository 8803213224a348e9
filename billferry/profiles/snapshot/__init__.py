"""Profiles that read the snapshot tables defined in :mod:`billferry.sources.schema`."""

from billferry.profiles.snapshot import files, flat, ledgers, linked, screened, services

PROFILES = (
    files.cards_as_subscribers,
    files.consolidated,
    files.delimited_file,
    flat.by_id,
    flat.by_login,
    flat.dial_up,
    flat.id_keyed,
    flat.mailboxes,
    flat.named_tariffs,
    flat.one_line_addresses,
    flat.overview,
    flat.packed_columns,
    flat.passwordless,
    flat.plain,
    flat.vouchers,
    ledgers.credit_accounts,
    ledgers.ledger_balances,
    ledgers.versioned_attributes,
    ledgers.versioned_attributes_all_fields,
    linked.address_chain,
    linked.all_accounts,
    linked.allowed_ips,
    linked.company_billed,
    linked.linked_accounts,
    linked.status_tables,
    linked.tariff_history,
    screened.child_logins,
    screened.child_logins_all_fields,
    screened.legacy_charset,
    services.service_records,
    services.service_records_all_fields,
)
