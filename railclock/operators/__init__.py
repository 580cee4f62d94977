"""DataFrame transformations that turn raw records into dashboard metrics."""
