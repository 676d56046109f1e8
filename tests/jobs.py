"""The built-in jobs, their reference SQL, and helpers for running them concurrently."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from unittest import mock

from tillcast.cli import available_jobs

JOBS = available_jobs()

_JOB_NAME = "tillcast.test.job"


def _get_reference_sql(job):
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


SQL = {name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))}


def get_selected_params(request, arg_name="name"):
    """Return the distinct values of a parametrised argument across the requesting module's selected tests."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return list(
        dict.fromkeys(
            item.callspec.params[arg_name]
            for item in items
            if arg_name in item.callspec.params
        )
    )


def run_concurrently(func, names):
    """Run ``func(name)`` for each name in a thread pool and return the completed futures by name.

    Small jobs spend most of their time in query planning, so several are run at once.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(func, name) for name in names}


@contextmanager
def recorded_plans(session):
    """Record the physical plan of every DataFrame that is checkpointed, collected to Arrow or written.

    Plans are grouped by the calling thread's job name.
    """
    plans = defaultdict(list)
    df_class = type(session.range(0))

    def record_plan(action):
        def wrapper(df):
            plan = df._jdf.queryExecution().executedPlan().toString()
            plans[session.sparkContext.getLocalProperty(_JOB_NAME)].append(plan)
            return action(df)

        return wrapper

    actions = {
        name: record_plan(getattr(df_class, name)) for name in ("checkpoint", "toArrow")
    }
    with mock.patch.multiple(
        df_class, write=property(record_plan(df_class.write.fget)), **actions
    ):
        yield plans


def run_job(session, data_dir, name):
    """Run a job and return its result as an Arrow table. Threads started by the job inherit its name."""
    session.sparkContext.setLocalProperty(_JOB_NAME, name)
    return JOBS[name](session, data_dir).toArrow()


def count_shuffled_rows(spark, job_group):
    """Return the total number of shuffle records written by a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Skipped stages are evicted from the status store early, so their info may be missing.
    executed_stages = [
        stage
        for stage in stages
        if (info := tracker.getStageInfo(stage)) and info.numCompletedTasks
    ]
    return sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in executed_stages
    )
