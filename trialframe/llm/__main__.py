from trialframe.cli import main
from trialframe.jobs import get_module_jobs
from trialframe.llm import reports

if __name__ == "__main__":
    main(jobs=get_module_jobs(reports))
