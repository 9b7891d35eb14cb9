from datetime import datetime, timezone


def utc(text: str) -> datetime:
    """Naive UTC datetime as Spark returns it in a UTC session."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M")


def aware(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=timezone.utc)
