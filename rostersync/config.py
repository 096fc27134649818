"""Settings of one synchronisation between the HR export and the directory.

Every operator takes a :class:`SyncConfig` instead of reading globals, so one
deployment can point the same jobs at another domain, OU layout or cut-off date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Bits of the directory's userAccountControl attribute, by name.
ACCOUNT_FLAGS = {
    "script": 1,
    "account_disable": 2,
    "homedir_required": 8,
    "passwd_notreqd": 32,
    "normal_account": 512,
    "dont_expire_password": 65536,
    "trusted_for_delegation": 524288,
    "password_expired": 8388608,
}

# Object classes of a new user entry, in the order they are written.
USER_CLASSES = ("top", "person", "organizationalPerson", "user")
# Object classes of a new group entry.
GROUP_CLASSES = ("top", "group")

# Spark conf keys that override the defaults of a job run.
CONF_AS_OF = "spark.rostersync.asOf"
CONF_NAMING = "spark.rostersync.naming"
# Folder of the link store; when set, jobs also read the link tables from there.
CONF_LINKS = "spark.rostersync.links"


@dataclass(frozen=True)
class SyncConfig:
    """Directory layout, naming policy and cut-off date of a run.

    ``as_of`` is the day on which employments are tested for being active; the
    jobs pin it so that a rerun of the same export gives the same result.
    ``naming`` is ``'compat'`` (the collision-suffix rule, namesakes in one batch
    may clash and wait for a later run) or ``'unique'`` (stem, stem2, stem3, ...).
    """

    domain_dn: str = "DC=example,DC=org"
    principal_suffix: str = "example.org"
    user_ou: str = "OU=SyncUsers,DC=example,DC=org"
    group_ou: str = "OU=SyncGroups,OU=SecurityGroups,DC=example,DC=org"
    department_ou: str = "OU=Departments,OU=SyncGroups,OU=SecurityGroups,DC=example,DC=org"
    post_ou: str = "OU=Posts,OU=SyncGroups,OU=SecurityGroups,DC=example,DC=org"
    department_prefix: str = "dept"
    post_prefix: str = "post"
    excluded_departments: tuple[str, ...] = ("000000900",)
    as_of: dt.date = dt.date(2025, 9, 1)
    naming: str = "compat"
    new_user_flags: tuple[str, ...] = field(default=("normal_account", "account_disable"))

    def with_as_of(self, as_of: dt.date | str) -> "SyncConfig":
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        return replace(self, as_of=as_of)

    @property
    def audit_month(self) -> str:
        return self.as_of.strftime("%Y_%m")

    @property
    def new_user_control(self) -> int:
        value = 0
        for name in self.new_user_flags:
            value |= ACCOUNT_FLAGS[name]
        return value


def config_from_spark(spark, base: SyncConfig | None = None) -> SyncConfig:
    """The default config, with ``as_of`` and ``naming`` taken from the Spark conf when set."""
    cfg = base or SyncConfig()
    as_of = spark.conf.get(CONF_AS_OF, None)
    if as_of:
        cfg = cfg.with_as_of(as_of)
    naming = spark.conf.get(CONF_NAMING, None)
    if naming:
        cfg = replace(cfg, naming=naming)
    return cfg
