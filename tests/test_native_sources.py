"""Tests for profiles and load jobs on native billing schemas. All logins, passwords and passphrases are fake.

Unset string columns default to their column name, so the expected output shows each field's source column.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from billferry import Options, Source, Wave
from billferry.functions.codecs import derive_mysql_aes_key
from billferry.migration import build_records
from billferry.options import CUTOVER_TIME
from billferry.plans import loads, payments, remodel
from billferry.sinks.import_file import format_import_line
from billferry.sources import native
from tests.support import make_frame, rows_of, write_files

TYPES = {
    "": "string",
    "i": "bigint",
    "m": "decimal(20,6)",
    "t": "timestamp_ntz",
    "b": "binary",
}
KEY_PHRASE = "made-up phrase"
PACKED_FIELDS = [
    "||".join(f"{column}{position}" for position in range(35)) for column in "op"
]
EPOCH = 1_700_000_000
JANUARY = datetime(2025, 1, 2)
JULY = datetime(2025, 7, 1)
AUGUST = datetime(2025, 8, 1)


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame factory that takes a 'name name:type ...' schema and rows of leading column values."""

    def build_table(schema_spec, *rows):
        type_codes = dict(column.partition(":")[::2] for column in schema_spec.split())
        defaults = {
            name: name for name, type_code in type_codes.items() if not type_code
        }
        ddl = ", ".join(
            f"`{name}` {TYPES[type_code]}" for name, type_code in type_codes.items()
        )
        return make_frame(
            spark,
            ddl,
            *(defaults | dict(zip(type_codes, row, strict=False)) for row in rows),
        )

    return build_table


@pytest.fixture(scope="module")
def lines(spark):
    """Return a helper that renders a native profile's import lines in order, unquoted and space-separated."""

    def render_lines(profile, tables, **options):
        records = build_records(
            f"native.{profile}",
            Source.frames(spark, **tables),
            Options(key_phrase=KEY_PHRASE, **options),
        )
        formatted_rows = rows_of(
            records.rows.orderBy(*records.order).select(format_import_line(records))
        )
        return [
            line.replace('"', "").replace("\t", " ").rstrip()
            for (line,) in formatted_rows
        ]

    return render_lines


def encrypt_passwords(users_df):
    return users_df.withColumn(
        "passwd",
        F.aes_encrypt(
            "passwd",
            F.lit(derive_mysql_aes_key(KEY_PHRASE)),
            F.lit("ECB"),
            F.lit("PKCS"),
        ),
    )


def test_dial_up_and_mailboxes(table, lines):
    users_df = table(
        "user email crypt_method:i credit:m blocked:i simultaneous_use:i gid:i allow_callback:i deposit:m "
        "password expired add_date address fio phone framed_ip speed email_pass",
        (" ann", "ann@example.org", 1, 5, 1, 2, 3, 1, 0),
        ("0",),
    )
    common_fields = (
        "1.CREDIT=5.00 1.DISABLE=1 1.EXPIRE=expired 1.REGISTRATION=add_date 3.ADDRESS_STREET=address 3.FIO=fio "
        "3.PHONE=phone 4.CALLBACK=1 4.IP=framed_ip 4.SIMULTANEONSLY=2"
    )
    assert lines("dial_up", {"users": users_df}) == [
        f"ann password {common_fields} 4.TP_ID=3 5.SUM=0.00"
    ]
    assert lines("mailboxes", {"users": users_df}, mail_domain=4) == [
        f"ann email_pass {common_fields} 4.SPEED=speed 4.TP_ID=3 5.SUM=0.00 "
        "6.DOMAINS_SEL=4 6.PASSWORD=email_pass 6.USERNAME=ann"
    ]


@pytest.mark.parametrize(
    ("profile", "name", "columns", "rows", "expected"),
    [
        (
            "id_keyed",
            "users",
            "id:i login reg_date:i credit:m block:i tariff:i bill:m password actual_address email full_name ip",
            [(9, "ann", EPOCH, 1, 1, 7, 2), (10, "ann"), (0, "root")],
            [
                "ann password 3.ADDRESS_STREET=actual_address 3.EMAIL=email 3.FIO=full_name 4.IP=ip",
                "ann password 1.CREDIT=1.00 1.DISABLE=1 1.REGISTRATION=2023-11-14 3.ADDRESS_STREET=actual_address "
                "3.EMAIL=email 3.FIO=full_name 4.IP=ip 4.TP_ID=7 5.SUM=2.00",
            ],
        ),
        (
            "passwordless",
            "users",
            "name allowsince:t balance:m since address rem email fullname phone",
            [("ann", JANUARY, 2)],
            [
                "ann - 1.ACTIVATE=2025-01-02 1.EXPIRE=2025-01-02 1.REGISTRATION=since 3.ADDRESS_STREET=address "
                "3.COMMENTS=rem 3.EMAIL=email 3.FIO=fullname 3.PHONE=phone 5.SUM=2.00"
            ],
        ),
        *(
            (
                profile,
                name,
                "login Credit:m Cash:m Password StgGroup Address Note Email RealName Phone IP Tariff",
                [("ann", 1, 2), ("ann", 1, 2), ("a nn", 0, 9)],
                [
                    "ann Password 1.CREDIT=1.00 1.GID=StgGroup 3.ADDRESS_STREET=Address 3.COMMENTS=Note 3.EMAIL=Email "
                    "3.FIO=RealName 3.PHONE=Phone 4.IP=IP 4.TP_ID=Tariff 5.SUM=2.00"
                ],
            )
            for profile, name in (
                ("named_tariffs", "tb_users"),
                ("named_tariffs_unprefixed", "users"),
            )
        ),
        (
            "cards_as_subscribers",
            "data",
            "TariffPlanNameID:i Saldo:m CardNumber PIN SerialNumber TariffPlanName SubscriberName",
            [(7, 2)],
            [
                "CardNumber PIN 3._serialnumber=SerialNumber 3._subscribername=SubscriberName "
                "3._tariffplanname=TariffPlanName 4.TP_ID=7 5.SUM=2.00"
            ],
        ),
        (
            "by_login",
            "users",
            "user__createdt:t user__deletedt:t group__id:i user_state__id:i tariff__id:i "
            "user__login user__pass user__framed_ip_address",
            [(JANUARY, JULY, 2, 3, 7)],
            [
                "user__login user__pass 1.CREDIT_DATE=2025-01-02 1.DELETED=2025-07-01 00:00:00 1.GID=2 4.DISABLE=3 "
                "4.IP=user__framed_ip_address 4.TP_ID=7"
            ],
        ),
        (
            "by_id",
            "klientai",
            "id:i timestamp:t planas_id:i asmeninis_kreditas:m s_login s_password sutartis vardas pavarde miestas "
            "gatve namas butas email kodas planas kreipinys filialas pvm_kodas",
            [(5, JANUARY, 7, 1)],
            [
                "s_login s_password 1.CREDIT=1.00 1.REGISTRATION=2025-01-02 1.UID=kodas 3.ADDRESS_BUILD=namas "
                "3.ADDRESS_FLAT=butas 3.ADDRESS_STREET=gatve 3.BRANCH_OFFICE=filialas 3.CITY=miestas "
                "3.CONTRACT_ID=sutartis 3.EMAIL=email 3.FIO=vardas pavarde 3._TAX_CODE=pvm_kodas 4.STATUS=kreipinys "
                "4.TP_ID=planas 4.TP_NUM=7 id=5"
            ],
        ),
        (
            "packed_columns",
            "stat",
            "usrip ballance spdlim stopdate otherinfo pinfo user_name user_pswd group_guid contract FIO tarif",
            [
                ("1.1.1.1;", "2,5 Грн.", "2,5 Mb", "02.01. 2025", *PACKED_FIELDS),
            ],
            [
                "user_name user_pswd 1.COMPANY_ID=p28 1.CREDIT=o34 1.EXPIRE=2025-01-02 1.GID_NAME=group_guid "
                "3.ADDRESS_FULL=o2 3.COMMENTS=o9 o25 p26 3.CONTRACT_ID=contract 3.EMAIL=o4 3.FIO=FIO "
                "3.PASPORT_DATE=p20 3.PASPORT_NUM=p21 p22 p23 3.PHONE=o3 4.CID=o6 4.CPE_MAC=o6 4.INTERNET_SKIP_FEE=1 "
                "4.IP=1.1.1.1 4.SPEED=2.5 4.TP_NAME=tarif 5.DESCRIBE=Migration 5.SUM=2.50"
            ],
        ),
    ],
)
def test_single_table_schemas(table, lines, profile, name, columns, rows, expected):
    assert lines(profile, {name: table(columns, *rows)}) == expected


def test_vouchers(table, lines):
    tables = {
        "voucher": table("username billingplan password", ("a", "Day"), ("b", "DAY")),
        "billingplan": table("id:i name", (1, "Day"), (2, "Day")),
    }
    assert lines("vouchers", tables) == ["a password 4.TP_ID=2", "b password"]
    assert lines("vouchers", tables, ignore_case=True)[1] == "b password 4.TP_ID=2"


def test_company_billed(table, lines):
    tables = {
        "users": table(
            "uid:i id credit:m company_id:i bill_id:i disable:i reduction:m gid:i "
            "password activate expire registration",
            (1, "ann", 0, 5, 10, 1, 3, 2),
            (2, "bob", 4, 0, 10),
        ),
        "users_pi": table(
            "uid:i country_id:i fio phone email address_street address_build address_flat comments contract_id "
            "contract_date contract_sufix pasport_num pasport_date pasport_grant zip city",
            (1, 804),
        ),
        "companies": table("id:i bill_id:i credit:m", (5, 50, 100)),
        "bills": table("id:i deposit:m", (10, 1), (50, 500)),
        "dv_main": table(
            "uid:i tp_id:i ip:i CID filter_id", (1, 8, 1), (1, 7, 3_232_235_521)
        ),
    }
    assert lines("company_billed", tables) == [
        "ann password 1.ACTIVATE=activate 1.COMPANY_ID=5 1.CREDIT=100.00 1.DISABLE=1 1.EXPIRE=expire 1.GID=2 "
        "1.REDUCTION=3.00 1.REGISTRATION=registration 3.ADDRESS_BUILD=address_build 3.ADDRESS_FLAT=address_flat "
        "3.ADDRESS_STREET=address_street 3.CITY=city 3.COMMENTS=comments 3.CONTRACT_DATE=contract_date "
        "3.CONTRACT_ID=contract_id 3.CONTRACT_SUFIX=contract_sufix 3.COUNTRY_ID=804 3.EMAIL=email 3.FIO=fio "
        "3.PASPORT_DATE=pasport_date 3.PASPORT_GRANT=pasport_grant 3.PASPORT_NUM=pasport_num 3.PHONE=phone 3.ZIP=zip "
        "4.CID=CID 4.FILTER_ID=filter_id 4.IP=192.168.0.1 4.TP_ID=7 5.DESCRIBE=Migration 5.SUM=500.00",
        "bob password 1.ACTIVATE=activate 1.CREDIT=4.00 1.EXPIRE=expire 1.REGISTRATION=registration "
        "5.DESCRIBE=Migration 5.SUM=1.00",
    ]


def test_tariff_history(table, lines):
    history = [
        (1, 5, datetime(2024, 1, 1)),
        (1, 28, JANUARY),
        (1, 5, CUTOVER_TIME),
        (1, 28, AUGUST),
        (1, 5, JULY),
    ]
    tables = {
        "billservice_account": table(
            "id:i username status:i deleted:t created:t credit:m ballance:m account_group_id:i vlan:i password room "
            "region street city postcode house house_bulk row entrance comment contract email fullname phone_m "
            "passport passport_date passport_given private_passport_number passportdislocate",
            (1, "ann", 4, None, JANUARY, 1, 2, 3, 9),
            (2, "parked", 1),
            (3, "deleted", 1, JANUARY),
        ),
        "billservice_accounttarif": table(
            "account_id:i tarif_id:i datetime:t",
            *history,
            (2, 28, JANUARY),
            (3, 5, JANUARY),
        ),
        "billservice_tariff": table("id:i name", (5, "Home"), (28, "Parked")),
        "billservice_subaccount": table(
            "account_id:i password vpn_ip_address", (1, "sub")
        ),
        "billservice_accounthardware": table(
            "account_id:i hardware_id:i datetime:t comment returned",
            (1, 6, JANUARY, "lent"),
        ),
        "billservice_hardware": table("id:i model_id:i name sn", (6, 66)),
    }
    assert lines("tariff_history", tables) == [
        "ann password 1.CREDIT=1.00 1.DISABLE=4 1.GID=3 1.REGISTRATION=2025-01-02 3.ADDRESS_BUILD=house "
        "3.ADDRESS_FLAT=room 3.ADDRESS_STREET=street 3.CITY=city 3.COMMENTS=comment 3.CONTRACT_ID=contract "
        "3.DISTRICT=region 3.EMAIL=email 3.ENTRANCE=entrance 3.FIO=fullname 3.FLOOR=row 3.PASPORT_DATE=passport_date "
        "3.PASPORT_GRANT=passport_given 3.PASPORT_NUM=passport 3.PHONE=phone_m 3.TAX_NUMBER=private_passport_number "
        "3.ZIP=postcode 3._ADDRESS_HOUSE_BULK=house_bulk 3._HARDWARE_COMMENT=lent 3._HARDWARE_DATE=2025-01-02 "
        "3._HARDWARE_MODEL_ID=66 3._HARDWARE_NAME=name 3._HARDWARE_RETURNED=returned 3._HARDWARE_SN=sn "
        "3._PASPORT_REG=passportdislocate 4.CHANGE_TP_DATE=2025-07-01 4.CHANGE_TP_NAME=Home 4.IP=vpn_ip_address "
        "4.PASSWORD=sub 4.TP_NAME=Parked 4.TP_NUM=28 4.VLAN=9 5.SUM=2.00"
    ]


def test_linked_accounts_and_all_accounts(table, lines):
    tables = {
        "users": table(
            "id:i login create_date:i is_blocked:i house_id:i password full_name email passport actual_address "
            "flat_number home_telephone work_telephone mobile_telephone icq_number web_page",
            (1, "ann", EPOCH, 16, 4),
            (2, "no_account"),
        ),
        "users_accounts": table("uid:i account_id:i comments", (1, 10), (1, 11)),
        "accounts": table(
            "id:i balance:m credit:m is_blocked:i is_deleted:i",
            (10, 1, 1, 0, 1),
            (11, 2, 3, 256, 0),
        ),
        "users_groups_link": table("user_id:i group_id:i", (1, 3), (1, 2)),
        "account_tariff_link": table(
            "account_id:i tariff_id:i discount_period_id:i is_deleted:i",
            (10, 6, 1, 0),
            (11, 5, 1, 1),
            (11, 7, 1, 0),
        ),
        "discount_periods": table("id:i start_date:i end_date:i", (1, EPOCH, 0)),
        "service_links": table("id:i user_id:i is_deleted:i", (1, 1, 1), (2, 1, 0)),
        "iptraffic_service_links": table(
            "id:i ip_group_id:i is_deleted:i", (1, 1, 0), (2, 2, 0)
        ),
        "ip_groups": table(
            "ip_group_id:i ip:i is_deleted:i mac", (1, 1, 0), (2, -1_062_731_775, 0)
        ),
        "tariffs": table("id:i name is_deleted:i", (7, "Home", 0)),
        "groups": table("id:i group_name", (2,)),
        "houses": table("id:i street number building post_code city", (4,)),
    }
    personal_fields = (
        "3.EMAIL=email 3.FIO=full_name 3.PASPORT_GRANT=passport 3.PHONE=home_telephone"
    )
    assert lines("linked_accounts", tables) == [
        "ann password 1.ACTIVATE=2023-11-14 1.CREDIT=3.00 1.DISABLE=1 1.EXPIRE=0000-00-00 1.GID=2 "
        "1.REGISTRATION=2023-11-14 3.ADDRESS_BUILD=number 3.ADDRESS_FLAT=flat_number 3.ADDRESS_STREET=street "
        f"3.CITY=city 3.COMMENTS=comments 3.COUNTRY_ID=804 {personal_fields} 3.ZIP=post_code 3._entrance=building "
        "3._group_name=group_name 3._icq_number=icq_number 3._mobile=mobile_telephone 3._old_id=1 3._tariff_name=Home "
        "3._web_page=web_page 3._work_telephone=work_telephone 4.CID=mac 4.IP=192.168.0.1 4.TP_ID=7 5.SUM=2.00"
    ]
    assert lines("all_accounts", tables) == [
        "ann password 1.ACTIVATE=2023-11-14 1.CREDIT=1.00 1.DISABLE=16 1.EXPIRE=1970-01-01 1.GID=2 "
        "1.REGISTRATION=2023-11-14 3.ADDRESS_BUILD=4 3.ADDRESS_FLAT=flat_number 3.ADDRESS_STREET=actual_address "
        f"3.COMMENTS=comments {personal_fields} 4.TP_ID=6 5.SUM=1.00"
    ]


def test_status_tables(table, lines):
    columns = (
        "uid:i user blocked:i real_ip:i houseid:i gid:i credit:m deposit:m fixed_cost:m password expired add_date prim "
        "numdogovor email fio passportserie phone mob_tel sms_tel local_mac framed_ip framed_mask local_ip app address"
    )
    tables = {
        "users": table(columns, (1, "Ann", 0, 1, 4, 7, 1, 2, 3)),
        "usersblok": table(columns, (2, "bob", 1)),
        "usersdel": table(columns, (3, "bob", 0)),
        "usersfreeze": table(columns, (4, "cat", 0)),
        "lanes_houses": table("houseid:i neighborhoodid:i house", (4, 5, "")),
        "lanes_neighborhoods": table("neighborhoodid:i neighborhoodname", (5,)),
        "packets": table(
            "gid:i fixed_cost:m do_fixed_credit_summa:m packet", (7, 8, 9)
        ),
        "inetspeedlist": table("username user_speed_in:i", ("ann", 2560)),
        "usersadress": table("user lane house porches floors", ("ANN",)),
    }
    active, blocked, deleted, frozen = lines("status_tables", tables, ignore_case=True)
    assert active == (
        "Ann password 1.CREDIT=1.00 1.EXPIRE=expired 1.REDUCTION=3.00 1.REGISTRATION=add_date 3.ADDRESS_BUILD=house "
        "3.ADDRESS_FLAT=app 3.ADDRESS_STREET=lane 3.COMMENTS=prim 3.CONTRACT_ID=numdogovor 3.EMAIL=email "
        "3.ENTRANCE=porches 3.FIO=fio 3.FLOOR=floors 3.PASPORT_GRANT=passportserie 3.PHONE=phone 3._CEL_PHONE=sms_tel "
        "3._DISTRICT=neighborhoodname 3._MOB_TEL=mob_tel 4.CID=local_mac 4.IP=framed_ip 4.MONTH_FEE=8.00 "
        "4.NETMASK=framed_mask 4.SPEED=2.5000 4.TP_NAME=packet 4.TP_NUM=7 4.USER_CREDIT_LIMIT=9.00 5.SUM=2.00"
    )
    status_fields = [
        [field for field in line.split() if "DISABLE" in field or "DELETED" in field]
        for line in (blocked, deleted, frozen)
    ]
    assert status_fields == [
        ["1.DISABLE=1", "4.DISABLE=4"],
        ["1.DELETED=1"],
        ["4.DISABLE=3"],
    ]
    assert {"3.ADDRESS_STREET=address", "4.IP=local_ip"} <= set(frozen.split())


def test_address_chain(table, lines):
    tables = {
        "clients": table("id:i login id_groups:i date", (1, "ann", 2), (2, "bare")),
        "clients_vpn": table("id:i key", (1,)),
        "clients_addr": table("id:i addr_eth addr_ip", (1, "b", "1"), (1, "a", "2")),
        "clients_traff_check_money": table(
            "id:i traff_tarif:i traff_money_add:m", (1, 7, 3)
        ),
        "bus_tarif_plane": table("id:i discount:m speed", (7, 4)),
        "contacts": table(
            "id:i addr_registration:i num_contract email surname phone_mob "
            "passport_date passport_create passport_namber",
            (1, 5),
        ),
        "contacts_addr": table("id:i street:i house apartment comment", (5, 6)),
        "street": table("id:i city_id:i name", (6, 8, "Main")),
        "city": table("city:i name", (8, "Town")),
    }
    assert lines("address_chain", tables) == [
        "ann key 1.ACTIVATE=date 1.GID=2 1.REDUCTION=4.00 3.ADDRESS_BUILD=house 3.ADDRESS_FLAT=apartment "
        "3.ADDRESS_STREET=Main 3.CITY=Town 3.COMMENTS=comment 3.CONTRACT_ID=num_contract 3.EMAIL=email 3.FIO=surname "
        "3.PASPORT_DATE=passport_date 3.PASPORT_GRANT=passport_create 3.PASPORT_NUM=passport_namber 3.PHONE=phone_mob "
        "4.CID=a 4.IP=2 4.SPEED=speed 4.TP_ID=7 5.SUM=3.00",
        "bare - 1.ACTIVATE=date",
    ]


def test_allowed_ips(table, lines):
    tables = {
        "tb_users": table(
            "pk_user:i credit:m fk_tariff:i cash:m name passwd address note real_name phone",
            (1, 2, 7, 3),
        ),
        "tb_allowed_ip": table(
            "fk_user:i ip", (1, "10.0.0.2"), (1, "10.0.0.1"), (1, None)
        ),
    }
    assert lines("allowed_ips", tables) == [
        "name passwd 1.CREDIT=2.00 3.ADDRESS_STREET=address 3.COMMENTS=note 3.FIO=real_name 3.PHONE=phone "
        "4.IP=10.0.0.1 4.TP_ID=7 5.SUM=3.00"
    ]


def test_ledger_balances_sum_equal_amounts_without_join_fan_out(table, lines):
    tables = {
        "customers": table(
            "id:i creationdate:i deleted:i pin address message email lastname phone1 zip city",
            (1, 0, 1),
            (2,),
        ),
        "assignments": table("customerid:i tariffid:i", (1, 8), (1, 7)),
        "customerassignments": table("customerid:i customergroupid:i", (1, 2), (1, 3)),
        "cash": table("customerid:i value:m", (1, 5), (1, 5), (404, 1)),
    }
    personal_fields = "3.ADDRESS_STREET=address 3.CITY=city 3.COMMENTS=message 3.EMAIL=email 3.FIO=lastname 3.PHONE=phone1 3.ZIP=zip"
    assert lines("ledger_balances", tables) == [
        f"1 pin 1.DISABLE=1 1.GID=2 1.REGISTRATION=1970-01-01 {personal_fields} 4.TP_ID=7 5.SUM=10.00",
        f"2 pin {personal_fields} 5.SUM=0.00",
    ]


@pytest.fixture(scope="module")
def credited(table):
    """Return source tables for the three schemas that store encrypted passwords."""
    users_df = table(
        "id:i name grp:i contract_date:i discount:m balance:m start_day:i srvs:i paket:i next_paket:i paket3:i "
        "next_paket3:i switch:i passwd contract comment fio ip",
        (1, "ann", 2, EPOCH, 3, 100, 4, 13, 5, 0, 6, 8, 9),
        (2, "other_wave", 1),
    )
    payment_rows = [
        (1, 20, 20, 1000, 0),
        (1, 5, 20, 1000, EPOCH),
        (1, 1, 21, 1000, 0),
        (1, 0, 30, 431, 1, "2025-08-01:clerk:7"),
    ]
    attribute_rows = [(1, 1, 9, "9"), (2, 1, 9, "10"), (3, 1, 5, "3"), (4, 1, 21, "3")]
    return {
        "users": encrypt_passwords(users_df),
        "pays": table("mid:i cash:m type:i category:i time:i reason", *payment_rows),
        "dopvalues": table(
            "line_id:i parent_id:i dopfield_id:i field_value", *attribute_rows
        ),
        "p_street": table("street:i name_street region:i", (3, "Київ вул. Садова", 1)),
        "plans2": table("id:i name", (5, "Home"), (7, "Next")),
        "plans3": table("id:i name", (6, "TV")),
        "usrvs": table("mid:i date_k:i name", (1, 0)),
        "hlstv_device": table("mid:i uuid url", (1,)),
        "vlan2user": table("id:i high_vlan:i low_vlan:i", (1, 100, 10)),
        "p_switch_f": table("switch:i ip name bras mac serial", (9, "10.9.9.9")),
        "regions": table("id:i name", (1, "North")),
        "user_grp": table("grp_id:i grp_name", (2,)),
        "users_services": table("uid:i service_id:i", (1, 4)),
        "services": table("service_id:i title", (4,)),
        "ip_pool": table("uid:i ip:i", (1, 167_772_161)),
        "data0": table(
            "uid:i _adr_street _adr_city _adr_house _adr_room _adr_telefon",
            (1, "Садова"),
        ),
    }


def test_versioned_attributes(credited, lines):
    assert lines("versioned_attributes", credited, wave=Wave(except_groups=[1])) == [
        "ann passwd 1.CREDIT=25.00 1.CREDIT_DATE=2023-11-14 1.GID=2 1.REDUCTION=3.00 1.UID=1 11.CHANGE_TP_NAME=8 "
        "11.TP_NAME=TV 13.DATE=2025-08-01 13.TP_NAME=Next 3.ADDRESS_BLOCK=3 3.ADDRESS_STREET=Садова 3.CITY=Київ  "
        "3.COMMENTS=comment 3.CONTRACT_DATE=2023-11-14 3.CONTRACT_ID=contract 3.FIO=fio 3.PHONE=10 3._FIELD_5=3 "
        "3._STARTDAY=4 3._SUM1=100.00 3._SUM2=25.00 4.IP=ip 4.TP_NAME=Home 5.SUM=75.00 9.TP_NAMES=4,3,1"
    ]


def test_versioned_attributes_with_network(credited, lines):
    assert lines(
        "versioned_attributes_with_network", credited, wave=Wave(logins=["ann"])
    ) == [
        "ann passwd 1.GID=2 1.GID_NAME=grp_name 1.REDUCTION=3.00 1.UID=1 11.CHANGE_TP_NAME=8 11.PLAYLIST=url "
        "11.SUBSCRIBE_ID=uuid 11.TP_ID=6 11.TP_NAME=TV 3.ADDRESS_STREET=Садова 3.CITY=Київ  3.COMMENTS=comment "
        "3.CONTRACT_DATE=2023-11-14 3.CONTRACT_ID=contract 3.FIO=fio 3._DISTRICT=North 4.IP=ip 4.NAS_DESCRIBE=bras "
        "4.NAS_IDENTIFIER=serial 4.NAS_IP=10.9.9.9 4.NAS_MAC=mac 4.NAS_NAME=name 4.SERVER_VLAN=100 4.TP_NAME=Home "
        "4.VLAN=10 5.SUM=100.00 9.TP_NAMES=4,3,1"
    ]


def test_credit_accounts(credited, lines):
    assert lines("credit_accounts", credited, wave=Wave(uids=(1, 1))) == [
        "ann passwd 1.CREDIT=26.00 1.CREDIT_DATE=2023-11-14 1.GID=2 1.REDUCTION=3.00 1.UID=1 "
        "3.ADDRESS_BUILD=_adr_house 3.ADDRESS_FLAT=_adr_room 3.ADDRESS_STREET=Садова 3.CITY=_adr_city "
        "3.COMMENTS=comment 3.CONTRACT_DATE=2023-11-14 3.CONTRACT_ID=contract 3.FIO=fio 3.PHONE=_adr_telefon "
        "3._SUM1=100.00 3._SUM2=26.00 4.IP=10.0.0.1 4.TP_NAME=title 5.SUM=74.00"
    ]


def test_legacy_charset(table, lines):
    encoded_name = "Иван".encode("cp1251")
    tables = {
        "USERS": table(
            "ID:i LOGIN PSW:b IDENTIFY:b ENABLED:i PARID:i HOME_ID:i OSTATOK:m TARIFF_NO:i EMAIL "
            "ACTIVATE_DATE A_HOME_NUMBER MAC IP",
            (1, "ann", b"\0\0", encoded_name, 0, 2, 3, 4, 7, "---"),
            (2, "10-20"),
        ),
        "HOMES": table("ID:i CITY STREET S_NUMBER", (3,)),
        "ATTRIBUTE_VALUES": table(
            "USER_ID:i ATTRIBUTE_ID:i ATTRIBUTE_VALUE:b",
            *(
                (1, *attribute)
                for attribute in [
                    (1, b"1"),
                    (1, b"2"),
                    (13, b"13"),
                    (16, encoded_name),
                    (17, b"01.02.85"),
                ]
            ),
        ),
    }
    assert lines("legacy_charset", tables) == [
        "ann xxxx 1.ACTIVATE=ACTIVATE_DATE 1.DISABLE=1 1.GID=2 3.ADDRESS_BUILD=S_NUMBER 3.ADDRESS_FLAT=A_HOME_NUMBER "
        "3.ADDRESS_STREET=STREET 3.CITY=CITY 3.FIO=Иван 3.PASPORT_DATE=1985-02-01 3.PASPORT_GRANT=Иван "
        "3.PASPORT_NUM=13 4.CID=MAC 4.IP=IP 4.TP_ID=7 5.SUM=4.00"
    ]


def test_child_logins(table, lines):
    tables = {
        "ABONENTS": table(
            "ID:i CREATE_DATE:t HOME_ID:i ACCOUNT_ID:i TARIF_ID:i LOYALTY_ID:i CONTRACT_NUMBER NAME SMS EMAIL",
            (1, JANUARY, 2, 3, 4, 5),
            (2,),
        ),
        "USERS": table(
            "ID:i ABONENT_ID:i LOGIN GEN_PWD IP:i",
            (3, 1, "b", "x", 2),
            (2, 1, "ann", "pw", 1),
            (1, 1, "tv", "y"),
        ),
        "HOMES": table("ID:i COUNTRY CITY REGION STREET S_NUMBER", (2, "\0x")),
        "ADMIN_ACCOUNTS": table(
            "ID:i ostatok:i debit:i credit:i", (3, 123_450_000_000, 10**10, 2 * 10**10)
        ),
        "ATTRIBUTE_VALUES": table(
            "ABONENT_ID:i ATTRIBUTE_ID:i ATTRIBUTE_VALUE",
            (1, 14, "AB"),
            (1, 13, "12"),
            (1, 16),
        ),
        "USLUGA": table(
            "ID:i NAME SUMMA:i",
            (1, "bundled", 0),
            (2, "cancelled", 0),
            (3, "alone", 5 * 10**10),
        ),
        "USERS_USLUGA": table(
            "ABONENT_ID:i USLUGA_ID:i NEXT_DATE:t DELETED:i ENABLED:i",
            *[(1, 1, JULY, 0, 1), (1, 2, JANUARY, 1, 1), (1, 3, AUGUST, 0, 1)],
        ),
        "TARIF_USERS_USLUGA": table("TARIF_ID:i USLUGA_ID:i", (4, 1), (404, 3)),
        "TARIF": table("ID:i", (4,)),
        "LOYALTYS": table("ID:i NAME", (5, "10")),
    }
    assert lines("child_logins", tables) == [
        "ann pw 1.ACTIVATE=2025-06-01 1.REDUCTION=10 11.IPTV_LOGIN=tv 11.IPTV_PASSWORD=y 12.TP_ID=3 12.TP_NAME=alone "
        "12.TP_SUM=5.00 3.ADDRESS_BUILD=S_NUMBER 3.ADDRESS_STREET=STREET 3.CITY=CITY 3.CONTRACT_DATE=2025-01-02 "
        "3.CONTRACT_ID=CONTRACT_NUMBER 3.EMAIL=EMAIL 3.FIO=NAME 3.PASPORT_GRANT=ATTRIBUTE_VALUE 3.PASPORT_NUM=AB12 "
        "3.PHONE=SMS 3._REGION=REGION 4.IP=0.0.0.1 4.LOGIN=ann 4.PASSWORD=pw 4.TP_NUM=4 5.SUM=11.35"
    ]


def test_service_records(table, lines):
    packed_ip_and_mask = bytes(12) + bytes([10, 0, 0, 1]), bytes(12) + bytes(
        [255, 255, 255, 0]
    )
    tables = {
        "accounts": table(
            "uid:i type:i login pass name descr email phone mobile birthdate inn pass_sernum pass_no pass_issuedate "
            "pass_issuedep pass_issueplace",
            (1, 1, "firm"),
            (2, 2, "ANN", None),
        ),
        "vgroups": table(
            "vg_id:i uid:i archive:i login pass descr tar_id:i",
            (1, 1, 0, "a_site", "pw", "two\nlines", 7),
            (2, 1, 1, "archived"),
            *((vg_id, 2, 0) for vg_id in range(3, 7)),
        ),
        "agreements": table(
            "uid:i date credit:m balance:m number code", (1, "2.1.2025", 3, 4)
        ),
        "usergroups_staff": table("uid:i group_id:i", (1, 12), (1, 6)),
        "usergroups": table("group_id:i name", (6,)),
        "accounts_addr": table(
            "uid:i city:i street:i building:i flat:i address", (1, 1, 1, 1, 1, "seat")
        ),
        "vgroups_addr": table(
            "vg_id:i city:i street:i building:i flat:i address", (1, 2, 2, 2, 2, "site")
        ),
        **{
            f"address_{component}": table(
                "record_id:i name idx",
                (1, f"{component}1", "zip1"),
                (2, f"{component}2", "zip2"),
            )
            for component in ("city", "street", "building", "flat")
        },
        "tarifs": table("tar_id:i descr", (7, "Office")),
        "staff": table(
            "vg_id:i archive:i segment:b mask:b",
            (1, 1, bytes(16)),
            (1, 0, *packed_ip_and_mask),
        ),
        "ports": table("vg_id:i device_id:i vlan_id:i name comment", (1, 8, 9, "ge0")),
        "vlans": table("record_id:i outer_vlan:i inner_vlan:i", (9, 100)),
        "devices": table("device_id:i", (8,)),
        "devices_options": table(
            "device_id:i name value",
            (8, "IP", "10.8.8.8"),
            (8, "Agent-Remote-Id"),
            (8, "Community"),
        ),
    }
    company_line, *duplicate_login_lines = lines("service_records", tables)
    assert company_line == (
        "a_site pw 1.ACTIVATE=2.1.2025 1.COMPANY_ADDRESS_BUILD=building1 1.COMPANY_ADDRESS_FLAT=flat1 "
        "1.COMPANY_ADDRESS_FULL=seat 1.COMPANY_ADDRESS_STREET=street1 1.COMPANY_CITY=city1 1.COMPANY_COMMENTS=descr "
        "1.COMPANY_NAME=name 1.COMPANY_ZIP=zip1 1.CREDIT=3.00 1.GID=6 1.GID_NAME=6 1.REGISTRATION=2025-01-02 "
        "3.ADDRESS_BUILD=building2 3.ADDRESS_FLAT=flat2 3.ADDRESS_FULL=site 3.ADDRESS_STREET=street2 "
        "3.BIRTH_DATE=birthdate 3.CITY=city2 3.COMMENTS=twolines 3.CONTRACT_DATE=2025-01-02 3.CONTRACT_ID=number "
        "3.EMAIL=email 3.FIO=name 3.PASPORT_DATE=pass_issuedate pass_issueplace "
        "3.PASPORT_GRANT=pass_issuedep pass_issueplace 3.PASPORT_NUM=pass_sernum-pass_no 3.PHONE=phone "
        "3.TAX_NUMBER=inn 3.ZIP=zip2 3._CODE=code 3._COMPANY=1 3._GIDS=6,12 3._MOBILE_PHONE=mobile 4.COMMENTS=comment "
        "4.IP=10.0.0.1 4.LOGIN=a_site 4.NAS_IP=10.8.8.8 4.NAS_MAC=value 4.NAS_MNG_PASSWORD=value 4.NAS_NAME=8 "
        "4.NETMASK=255.255.255.0 4.PASSWORD=pw 4.PORT=ge0 4.SERVER_VLAN=100 4.TP_NAME=Office 4.VLAN=1 5.SUM=4.00"
    )
    assert [line.split()[:3] for line in duplicate_login_lines] == [
        ["ann", "xxxx", "1.ACTIVATE=0000-00-00"]
    ] * 4
    assert len(lines("service_records", tables, login_like="A%", limit=3)) == 3


@pytest.fixture(scope="module")
def target(spark, table):
    return Source.frames(
        spark,
        users=table("uid:i id bill_id:i", (70, "ann", 700)),
        bills=table("id:i uid:i deposit:m", (700, 70, 1)),
        tarif_plans=table("id:i tp_id:i", (5, 55)),
    )


def test_payment_history(spark, table, target):
    source = Source.frames(
        spark,
        users=table("uid:i user", (1, "ann"), (2, "bob")),
        bugh_plategi_type=table("bughtypeid:i", (3,), (9,)),
        bugh_plategi_stat=table(
            "plategid:i uid:i bughtypeid:i summa:m date:t",
            (1, 1, 3, -5, JULY),
            (2, 2, 3, 6),
            (3, 1, 9, 7),
        ),
    )
    assert sorted(
        rows_of(
            payments.load_payments(spark, native.load_payment_history(source, target))
        )
    ) == [
        ("migrate: 1", 70, 700, True, -5, JULY),
        ("migrate: 2", 0, 0, False, 6, None),
    ]


def test_sectors_nodes_and_balances(spark, table, target, tmp_path):
    source = Source.frames(
        spark,
        sectors=table(
            "sectorid:i mask subnet routers vlanid:i sector dns_serv iface",
            (1, "0.0.1.0", "0.0.0.2", "x", 3),
        ),
        nodes=table("ownerid:i ipaddr:i mac", (1, 2)),
    )
    pools_df = loads.load_ip_pools(spark, native.load_address_sectors(source))
    assert rows_of(pools_df) == [
        (1, "sector", 2, 256, None, "dns_serv", 3, "iface/1", 1, 253)
    ]
    assert rows_of(loads.export_nodes(spark, native.load_network_nodes(source))) == [
        ("1\t0.0.0.2\tmac",)
    ]
    feed_dir = write_files(tmp_path, {"sums.txt": "ann\t15\n"})
    assert rows_of(
        loads.sync_balances(
            spark, native.load_target_accounts(target), feed_dir=feed_dir
        )
    ) == [(700, 70, 15, True)]


def test_full_database_migration(spark, table, target):
    source = Source.frames(
        spark,
        abon=table(
            "id:i groups:i state:i datetime:t depozit:m tarif:i street:i category:i mobile login password killed "
            "first_name second_name third_name email comment pass_data pass house apartment phone actual",
            (1, 2, 0, JANUARY, 9, 5, 4, 12, ""),
        ),
        groups=table("id:i name comment", (2,)),
        streets=table("id:i street", (4, "Main")),
        comp=table("user:i ip mac port", (1, "0.0.0.1")),
        modem=table("ip mac name_m type", ("172.17.0.1",), ("10.0.0.1",)),
        new_tarif=table(
            "id:i dayORmonth cost_day:m cost:m name", (154, "day", 1, 30), (5,)
        ),
        stat_serv_new=table(
            "user:i date_start:t summa:m tarif", (1, JULY, 3), (1, JULY, 3)
        ),
    )
    tables = remodel.build_target_tables(
        native.load_full_database(source, target),
        CUTOVER_TIME,
        remodel.PERIODIC_TARIFFS,
    )
    assert {name: rows_of(df) for name, df in tables.items()} == {
        "abon_tariffs": [(154, "name", 0, 1)],
        "bills": [(1, 1, 9, JANUARY)],
        "builds": [(1, 1, "house")],
        "districts": [(1, "Main District", "")],
        "fees": [(1, 1, "tarif", JULY, 3, 3)] * 2,
        "groups": [(2, "name", "comment")],
        "internet_main": [
            (1, 1, "mac", "port", 55, None),
            (2, 2_886_795_265, "mac", None, 1, "name_mtype"),
        ],
        "payments": [(1, 9, CUTOVER_TIME, 2_130_706_433, 2, "Migration")],
        "streets": [(1, "Main", 1)],
        "users": [(1, "login", 2, 1, 1, JANUARY, "password")],
        "users_contacts": [(1, 2, "phone")],
        "users_pi": [
            (
                1,
                "first_name",
                "second_name",
                "email",
                "comment",
                "pass",
                1,
                "Main",
                "house",
                "apartment",
                1,
            )
            + ("third_name", "pass_data", "actual", 12)
        ],
    }
