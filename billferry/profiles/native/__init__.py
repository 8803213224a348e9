"""Profiles that read a billing system's native tables by their original names and map all available fields."""

from billferry.profiles.native import flat, ledgers, linked, screened, services

PROFILES = (
    flat.by_id,
    flat.by_login,
    flat.cards_as_subscribers,
    flat.dial_up,
    flat.id_keyed,
    flat.mailboxes,
    flat.named_tariffs,
    flat.named_tariffs_unprefixed,
    flat.packed_columns,
    flat.passwordless,
    flat.vouchers,
    ledgers.credit_accounts,
    ledgers.ledger_balances,
    ledgers.versioned_attributes,
    ledgers.versioned_attributes_with_network,
    linked.address_chain,
    linked.all_accounts,
    linked.allowed_ips,
    linked.company_billed,
    linked.linked_accounts,
    linked.status_tables,
    linked.tariff_history,
    screened.child_logins,
    screened.legacy_charset,
    services.service_records,
)
