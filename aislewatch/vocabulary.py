"""Enums for fleet messages. Values match the exact strings used by robots and consumers."""

from enum import StrEnum


class Topic(StrEnum):
    TELEMETRY = "telemetry"
    ANOMALIES = "anomalies"
    INJECTED_FAULTS = "injected_faults"
    FLEET_STATE = "fleet_state"


class AlertType(StrEnum):
    HEALTH = "salute"
    DEADLOCK = "deadlock"
    LIVELOCK = "livelock"
    PREALERT = "previsione"


class FaultType(StrEnum):
    HEAT_RAMP = "deriva_termica"
    CURRENT_SPIKE = "spike_corrente"
    FAST_DRAIN = "batteria_collasso"
    FROZEN_SENSOR = "sensore_bloccato"
    BURSTS = "preavviso_intermittente"
    SENSOR_NOISE = "rumore_sensore"


class TaskState(StrEnum):
    IDLE = "idle"
    MOVING = "moving"
    BLOCKED = "blocked"
    CHARGING = "charging"


class NodeKind(StrEnum):
    CHARGING = "charging"
    REPAIR = "repair"
    RESERVE = "reserve"


class RunKind(StrEnum):
    FLEET = "fleet"
    LOAD = "load"


class Command(StrEnum):
    RETURN_TO_SERVICE = "return_to_service"
    DECOMMISSION = "decommission"


class RobotStatus(StrEnum):
    IN_REPAIR = "in riparazione (preventiva)"
    BACK_IN_RESERVE = "di riserva (rientrato)"
    BROKEN_DOWN = "in avaria"
    RESERVE = "di riserva"
    IN_SERVICE = "in servizio"
